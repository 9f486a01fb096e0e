"""A weighted lexicon of abusive terms, and a matcher that handles obfuscated spellings."""

import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from plantwatch.llm.texts import iter_chunks, lengths_to_offsets, split_words

STEM_MARK = "*"
PREFIX_MARK = "+"
THRESHOLD = 0.7

# Common English insults, used as the seed lexicon before any labeled data is available.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "clown",
    "clowns",
    "cretin*",
    "dimwit*",
    "disgusting",
    "dumbass*",
    "idiot*",
    "imbecil*",
    "jackass*",
    "loser",
    "losers",
    "moron*",
    "pathetic",
    "scum",
    "scumbag*",
    "stupid",
    "trash",
    "worthless",
)
# Common phrases in which those terms would be false positives.
HARMLESS_PHRASES = (
    "circus clown*",
    "clown fish",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
    "winners and losers",
)

# Maps Cyrillic, Greek and rare Latin homoglyphs to the ASCII letters they resemble.
_HOMOGLYPH_MAP = str.maketrans(
    "АВЕКМНОРСТУХЅІЈ" "авекмнорстухѕіјԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "αεικνορτυχ" "ıɑɡ",
    "abekmhopctyxsij" "abekmhopctyxsijdqw" "abezhikmnoptyx" "aeikvoptux" "iag",
)
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_MAP = str.maketrans("0134578@$!", "oieastbasi")

_INVISIBLE_PATTERN = regex.compile(r"\p{Cf}+")
_LEETSPEAK_PATTERN = regex.compile(
    r"(?<=\pL)[0-9]+|(?<![0-9@$])[0-9@$]++(?=\pL)|(?<=\pL)!(?=\pL)"
)
_NON_WORD_PATTERN = regex.compile(r"[^\pL\pM\pN\n]+")
_SHORT_TEXT_WORDS = 200


class Lexicon(NamedTuple):
    """Weights of words and phrases.

    A term ending in `*` also matches longer words with that prefix; a term ending in `+` matches
    only the longer words. Matches inside one of the `exceptions` are ignored. `limit` is the
    weight density at which a text scores `THRESHOLD`.
    """

    weights: Mapping[str, float] = dict.fromkeys(INSULTS, 1.0)
    exceptions: Sequence[str] = HARMLESS_PHRASES
    limit: float = 1.0


def normalize_texts(texts: pa.Array) -> Iterator[tuple[str, int]]:
    """Yield each text as lowercase words surrounded by single spaces, with its word count.

    Homoglyphs and leetspeak are mapped to the letters they represent, and invisible characters
    are removed. Accents are preserved because they distinguish words.
    """
    for chunk in iter_chunks(texts):
        words = split_words(texts[chunk].cast(pa.string()))
        vocab = pc.ascii_lower(pc.ascii_rtrim(words.vocabulary, string.punctuation))
        has_special_chars = pc.invert(pc.match_substring_regex(vocab, "^[a-zß-öø-ÿ]*$"))
        vocab = pc.replace_with_mask(
            vocab,
            has_special_chars,
            _deobfuscate_words(words.vocabulary.filter(has_special_chars)),
        )
        padded_vocab = pc.if_else(
            pc.equal(vocab, ""), "", pc.binary_join_element_wise(vocab, "", " ")
        )
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(words.counts), padded_vocab.take(words.codes)
        )
        normalized = pc.binary_join(word_lists, "").to_numpy(zero_copy_only=False)
        yield from zip(
            (f" {text}" for text in normalized), words.counts.tolist(), strict=True
        )


def _deobfuscate_words(words: pa.Array) -> pa.Array:
    entries = "\n".join(words.to_numpy(zero_copy_only=False))
    entries = _INVISIBLE_PATTERN.sub("", unicodedata.normalize("NFKC", entries))
    entries = entries.translate(_HOMOGLYPH_MAP).lower()
    entries = _LEETSPEAK_PATTERN.sub(
        lambda match: match[0].translate(_LEETSPEAK_MAP), entries
    )
    entries = _NON_WORD_PATTERN.sub(" ", entries).split("\n")
    return pc.ascii_trim(pa.array(entries[: len(words)], pa.string()), " ")


def density(
    weight: float | np.ndarray, word_count: int | np.ndarray
) -> float | np.ndarray:
    """Normalize matched weight by the square root of text length to limit dilution by padding."""
    return weight / (1 + word_count / _SHORT_TEXT_WORDS) ** 0.5


def density_to_score(densities: np.ndarray, limit: float) -> np.ndarray:
    """Map densities to scores between 0 and 1, such that `limit` maps to `THRESHOLD`."""
    return 1 - (1 - THRESHOLD) ** (densities / limit)


class Matcher:
    """An Aho-Corasick matcher that finds any number of terms and exception phrases in one pass."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._terms = len(terms)
        phrases = [*terms, *exceptions]
        patterns = defaultdict(list)
        for index, (normalized, _) in enumerate(
            normalize_texts(pa.array(phrases, pa.string()))
        ):
            phrase = phrases[index]
            if normalized.isspace():
                raise ValueError(f"the phrase {phrase!r} has no letter or digit")
            pattern = (
                normalized.rstrip()
                if phrase.endswith((STEM_MARK, PREFIX_MARK))
                else normalized
            )
            patterns[pattern].append((index, phrase.endswith(PREFIX_MARK)))
        # "1" is normalized to "i" but can also stand for "l", so match those variants too.
        variants = {
            pattern.replace("l", "i"): entries for pattern, entries in patterns.items()
        }
        self._automaton = ahocorasick.Automaton()
        for pattern, entries in (variants | patterns).items():
            self._automaton.add_word(
                pattern, (entries, len(pattern) - 2, len(pattern.strip()))
            )
        self._automaton.make_automaton()

    def matches(self, normalized_text: str) -> list[tuple[int, int]]:
        """Return the start offset and term index of each match outside of exception phrases."""
        candidates, excluded_positions = [], set()
        for end, (entries, offset, length) in (
            self._automaton.iter(normalized_text) if self._automaton else ()
        ):
            for index, requires_suffix in entries:
                if requires_suffix and normalized_text[end + 1] == " ":
                    continue
                if index < self._terms:
                    candidates.append((end - offset, index))
                else:
                    excluded_positions.update(
                        range(end - offset, end - offset + length)
                    )
        return [match for match in candidates if match[0] not in excluded_positions]

    def weight(self, normalized_text: str, weights: Sequence[float]) -> float:
        """Sum the weights of matched terms, counting only the highest at each start offset."""
        max_weight_by_start: dict[int, float] = {}
        for start, index in self.matches(normalized_text):
            max_weight_by_start[start] = max(
                max_weight_by_start.get(start, 0.0), weights[index]
            )
        return sum(max_weight_by_start.values())
