"""Labelling functions for toxicity: lexicons and regex patterns that vote on a text or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickwork.llm.texts import Words, normalize_texts, split_words

# Words are matched in full (None) and by prefixes of these lengths, which inflected forms share.
STEM_LENGTHS = None, 6, 5, 4

_UNICODE_PUNCTUATION = "¡¿«»‹›“”„‘’‚…–—·\N{NO-BREAK SPACE}"


def tokenize(texts: pa.LargeStringArray) -> Words:
    """Split texts into lowercase words with punctuation removed."""
    words = split_words(normalize_texts(texts))
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION
    ).dictionary_encode()
    codes = normalized.indices.to_numpy().astype(np.int64)[words.codes]
    return words._replace(vocabulary=normalized.dictionary, codes=codes)


def stem_words(
    vocabulary: pa.LargeStringArray, stem: int | None
) -> pa.LargeStringArray:
    """Truncate each word to ``stem`` characters, or leave it unchanged if ``stem`` is None."""
    return pc.utf8_slice_codeunits(vocabulary, 0, stem) if stem else vocabulary


@dataclass(frozen=True)
class Lexicon:
    """Votes if at least ``min_hits`` words, truncated to ``stem`` characters, are in ``terms``."""

    name: str
    terms: Sequence[str]
    stem: int | None = None
    min_hits: int = 1
    polarity: int = 1

    def votes(self, texts: pa.LargeStringArray, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts that this voter votes on."""
        terms = pa.array(self.terms, pa.large_string())
        in_lexicon = pc.is_in(stem_words(words.vocabulary, self.stem), terms)
        hits = words.rows[in_lexicon.to_numpy(zero_copy_only=False)[words.codes]]
        return np.bincount(hits, minlength=len(texts)) >= self.min_hits


@dataclass(frozen=True)
class Pattern:
    """Votes if a text matches ``regex``. Uses RE2, which guarantees linear-time matching."""

    name: str
    regex: str
    polarity: int = 1

    def votes(self, texts: pa.LargeStringArray, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts that this voter votes on."""
        return pc.match_substring_regex(texts, self.regex).to_numpy(
            zero_copy_only=False
        )


Voter = Lexicon | Pattern


def build_vote_matrix(
    texts: pa.LargeStringArray, voters: Sequence[Voter]
) -> np.ndarray:
    """Build a boolean vote matrix with one row per text and one column per voter."""
    words = tokenize(texts)
    return np.column_stack([voter.votes(texts, words) for voter in voters])


# Common abusive terms in English, German, French and Spanish.
_INSULT_TERMS = """idiot idiots moron morons imbecile imbeciles loser losers fool fools jerk jerks
    dumbass dimwit halfwit nitwit cretin clown clowns creep coward lunatic scumbag""".split()
_CONTEMPT_TERMS = """stupid dumb idiotic moronic brainless pathetic worthless useless disgusting repulsive
    revolting vile despicable ugly ignorant incompetent""".split()
_DEHUMANISING_TERMS = (
    "scum trash filth vermin subhuman parasites cockroaches degenerates savages".split()
)
_PROFANITY_TERMS = """fuck fucking fucker motherfucker shit shitty bullshit asshole assholes bitch bastard
    bastards dickhead wanker""".split()
_NON_ENGLISH_ABUSE_TERMS = """
    arschloch dummkopf vollidiot trottel depp abschaum mistkerl drecksau scheiße wichser
    connard connasse salaud salope crétin imbécile abruti ordure enculé merde
    idiota imbécil estúpido estúpida gilipollas cabrón pendejo escoria mierda""".split()
_ABUSE_TERMS = (
    _INSULT_TERMS
    + _CONTEMPT_TERMS
    + _DEHUMANISING_TERMS
    + _PROFANITY_TERMS
    + _NON_ENGLISH_ABUSE_TERMS
)
_COURTESY_TERMS = """thanks thank please sorry welcome appreciate kindly regards
    danke bitte merci cordialement gracias saludos""".split()

HAND_WRITTEN_VOTERS: tuple[Voter, ...] = (
    Lexicon("any abuse", _ABUSE_TERMS),
    Lexicon("repeated abuse", _ABUSE_TERMS, min_hits=2),
    Lexicon("insults", _INSULT_TERMS),
    Lexicon("contempt", _CONTEMPT_TERMS),
    Lexicon("dehumanising", _DEHUMANISING_TERMS),
    Lexicon("profanity", _PROFANITY_TERMS + _NON_ENGLISH_ABUSE_TERMS),
    Lexicon("courtesy", _COURTESY_TERMS, polarity=-1),
    Pattern(
        "name calling",
        rf"(?i)\byou(?: are|['’]re)?(?: (?:a|an|so|such|total|complete))* (?:{'|'.join(_ABUSE_TERMS)})",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:(?:will|gonna|going to|ll) (?:kill|hurt|beat|destroy) you|kill yourself"
        r"|hope you die|(?:should|deserves? to) (?:die|be shot))\b",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|go to hell|screw you|piss off|i hate you|nobody likes you)\b",
    ),
    Pattern(
        "masked swearing",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*!1]tch|a[$*]{2}hole|id[1!]ot)",
    ),
    Pattern("shouting", r"\b[A-Z]{3,}(?: [A-Z]{2,}){2,}!"),
)
