from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from wickwork.sources import named_files
from wickwork.sources.named_files import escape_name, write_named_files


def test_preserves_line_order_across_partitions(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines_df = spark.range(20_000, numPartitions=5).selectExpr(
        "if(id % 100 = 0, 'quiet', 'busy') AS name",
        "lpad(STRING(id DIV 900), 3, '0') AS section",
        "id AS position",
        "concat('ж', id) AS line",
    )
    assert write_named_files(lines_df.repartition(3), tmp_path, ".txt") == 2
    assert sorted(path.name for path in tmp_path.iterdir()) == ["busy.txt", "quiet.txt"]
    actual_lines = (tmp_path / "busy.txt").read_text().splitlines()
    assert actual_lines == [f"ж{number}" for number in range(20_000) if number % 100]


def test_write_is_idempotent_under_task_retries(spark, monkeypatch, tmp_path):
    def fail_first_attempt(func):
        def wrapper(*args):
            result = func(*args)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up loss of the executor")
            return result

        return wrapper

    for name in ("run_starts", "publish_file"):
        monkeypatch.setattr(
            named_files, name, fail_first_attempt(getattr(named_files, name))
        )
    lines_df = spark.range(200).selectExpr(
        "STRING(id % 20) AS name",
        "'' AS section",
        "id AS position",
        "STRING(id) AS line",
    )
    assert write_named_files(lines_df, tmp_path) == 20
    assert {path.name: path.read_text().split() for path in tmp_path.iterdir()} == {
        str(file_id): [str(number) for number in range(file_id, 200, 20)]
        for file_id in range(20)
    }


def test_writes_to_directory_with_special_characters(spark, tmp_path):
    output_dir = tmp_path / "50% [of] {all}*"
    lines_df = spark.sql(
        "SELECT 'a/b' AS name, '' AS section, 0 AS position, 'text' AS line"
    )
    write_named_files(lines_df, output_dir)
    assert {path.name: path.read_text() for path in output_dir.iterdir()} == {
        "a%2Fb": "text\n"
    }


def test_writes_to_viewfs_mount(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    lines_df = spark.sql(
        "SELECT 'a' AS name, '' AS section, 0 AS position, 'text' AS line"
    )
    write_named_files(lines_df, "viewfs://test/data/output")
    assert [path.read_text() for path in (tmp_path / "output").iterdir()] == ["text\n"]


def test_escape_name_preserves_safe_names():
    assert escape_name("Si-3.20_b") == "Si-3.20_b"


@given(
    st.sets(
        st.text(max_size=120) | st.text("._%/2E", max_size=3), min_size=2, max_size=20
    )
)
def test_escaped_names_are_unique_path_safe_and_not_hidden(names):
    escaped = {escape_name(name) for name in names}
    assert len(escaped) == len(names)
    for name in escaped:
        assert name.isascii() and len(name) < 250
        assert name[0] not in "._" and not set(name) & set('/\\:*?"<>| \0')
