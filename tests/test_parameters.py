import logging
from datetime import date, time

import pytest

from tests.made_up import config_xml, frame
from wickwork import CandleParameters, InvalidParameters
from wickwork.jobs.config_runs import validate_configs


def test_missing_or_empty_config_uses_defaults():
    defaults = CandleParameters(
        300_000, date(1900, 1, 1), date(2020, 1, 1), time(10), time(18)
    )
    assert (
        CandleParameters.from_xml(None) == CandleParameters.from_xml("<c/>") == defaults
    )


def test_from_xml_parses_all_properties():
    document = config_xml(
        width="\n 250 ",
        date_from=20110111,
        date_to=20110112,
        time_from="0930",
        time_to="2359",
    )
    expected = CandleParameters(
        250, date(2011, 1, 11), date(2011, 1, 12), time(9, 30), time(23, 59)
    )
    assert CandleParameters.from_xml(document) == expected


def test_from_xml_accepts_any_tag_and_uses_last_value_of_known_property():
    document = """<root>
        <a><name>candle.width</name><value>nonsense</value></a>
        <b><value>60000</value><name>candle.width</name></b>
        <!-- <c><name>candle.width</name><value>1</value></c> -->
        <d><name>Candle.Width</name><value>2</value></d>
        <e><name> candle.width</name><value/></e>
    </root>"""
    assert CandleParameters.from_xml(document) == CandleParameters(width_ms=60_000)


def test_property_overrides_constructor_argument():
    params = CandleParameters(width_ms=1, time_from=time(9))
    assert params.with_properties({"candle.width": "2"}) == CandleParameters(
        2, time_from=time(9)
    )


@pytest.mark.parametrize(
    ("document", "reason"),
    [
        (config_xml(width=0), "above 0"),
        (config_xml(width=-5), "above 0"),
        (config_xml(width=2**63), "64-bit"),
        (config_xml(width="5m"), "candle.width"),
        (config_xml(width="1_000"), "candle.width"),
        (config_xml(width=""), "candle.width"),
        (config_xml(date_to=20191131), "candle.date.to"),
        (config_xml(date_from="2019-12-05"), "yyyyMMdd"),
        (config_xml(date_from=" 20191205"), "yyyyMMdd"),
        (config_xml(time_to=2400), "candle.time.to"),
        (config_xml(time_from=130), "HHmm"),
        ("<c><p><name>other</name></p></c>", "lacks its name or value"),
        ("<c>", "malformed"),
        ("", "malformed"),
    ],
)
def test_invalid_config_raises_with_reason(document, reason):
    with pytest.raises(InvalidParameters, match=reason):
        CandleParameters.from_xml(document)


def test_validate_configs_flags_and_logs_invalid_configs(spark, caplog):
    configs = [
        {"config_name": "good"},
        {"config_name": "bad", "config_xml": config_xml(width="5m")},
    ]
    with caplog.at_level(logging.WARNING, logger="wickwork"):
        results = validate_configs(frame(spark, configs, "candle_configs")).collect()
    assert {row.config_name: row.is_valid for row in results} == {
        "good": True,
        "bad": False,
    }
    assert "bad: candle.width is '5m'" in caplog.text
    assert "good" not in caplog.text
