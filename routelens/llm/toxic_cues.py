"""Lexicons and regex patterns that signal toxic language, and their match counts per text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from routelens.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    iter_chunk_bounds,
    translate_and_concat,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_OTHER_NON_ASCII_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"


class Lexicon(NamedTuple):
    """Lowercase `words`, matched exactly, and `stems`, matched as word prefixes."""

    words: Sequence[str] = ()
    stems: Sequence[str] = ()


# Common abusive terms in English, German, French and Spanish, one line each. Corpus-specific terms are mined.
SEED_LEXICONS = {
    "insults": Lexicon(
        """clown coward cretin dumb fool idiot idiots imbecile jerk loser losers moron morons stupid
        depp dummkopf trottel vollidiot
        abruti connard crétin imbécile
        estúpido gilipollas idiota imbécil""".split()
    ),
    "contempt": Lexicon(
        """disgusting filth garbage parasite pathetic scum subhuman trash vermin vile worthless
        abschaum ekelhaft erbärmlich wertlos
        dégoûtant minable ordure racaille
        asqueroso basura escoria patético""".split()
    ),
    "profanity": Lexicon(stems="""asshole bastard bitch bullshit fuck shit
        arschloch scheiß
        merde putain salaud
        cabrón joder mierda""".split()),
}

# Regular expressions in RE2 syntax, which match in linear time.
PATTERNS = {
    "attacks": r"(?i)\b(you(['’]re| are)( such)?( an?)? (disgrace|dumb|fool|idiot|joke|stupid|useless)|shut up)\b",
    "threats": r"(?i)\b((beat|hurt|kill|shoot) (you|yourself)|(go|should) die|go to hell)\b",
    "masked_words": r"(?i)\b(f[*#@]+c?k|sh[*#!]t|b[*#!]tch|a[*$]{2}hole)",
    "shouting": r"(?m)^[^\p{Ll}\n]*\p{Lu}{4}[^\p{Ll}\n]*!$",
}


def cue_names(lexicons: Mapping[str, Lexicon]) -> list[str]:
    """Return the cue names: one per lexicon and pattern, then the total and distinct matches across all lexicons."""
    return [*lexicons, *PATTERNS, "listed_words", "distinct_listed_words"]


def count_cues(text: Column | str, lexicons: Mapping[str, Lexicon]) -> Column:
    """Return a struct of `n_words` and each cue's count over the full text. All counts are 0 for null text."""
    field_names = ["n_words", *cue_names(lexicons)]

    @arrow_udf(", ".join(f"{name} long" for name in field_names))
    def count_cues_udf(texts: pa.Array) -> pa.Array:
        chunk_counts = [
            _count_cues_in_batch(texts[start:end], lexicons)
            for start, end in iter_chunk_bounds(texts)
        ]
        return pa.StructArray.from_arrays(list(np.hstack(chunk_counts)), field_names)

    return count_cues_udf(make_valid_utf8(coalesce(text, lit(""))))


def _count_cues_in_batch(
    texts: pa.Array, lexicons: Mapping[str, Lexicon]
) -> np.ndarray:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_NON_ASCII_PATTERN, " "
    )
    data, offsets = map(
        pa.py_buffer, translate_and_concat(normalised, ALPHANUMERIC_LOWER_TABLE)
    )
    tokens = pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), offsets, data)
    )
    encoded = tokens.flatten().dictionary_encode()
    vocabulary, word_ids, text_idx = (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_parent_indices().to_numpy(),
    )

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    n_words = count_per_text(
        text_idx[pc.binary_length(vocabulary).to_numpy()[word_ids] > 0]
    )
    lexicon_masks = [
        _lexicon_mask(vocabulary, lexicon) for lexicon in lexicons.values()
    ]
    in_any_lexicon = np.logical_or.reduce(lexicon_masks)[word_ids]
    word_ids, text_idx = word_ids[in_any_lexicon], text_idx[in_any_lexicon]
    return np.array(
        [
            n_words,
            *(count_per_text(text_idx[mask[word_ids]]) for mask in lexicon_masks),
            *(
                pc.count_substring_regex(texts, pattern).to_numpy()
                for pattern in PATTERNS.values()
            ),
            count_per_text(text_idx),
            count_per_text(
                np.unique(text_idx * len(vocabulary) + word_ids) // len(vocabulary)
            ),
        ]
    )


def _lexicon_mask(vocabulary: pa.Array, lexicon: Lexicon) -> np.ndarray:
    mask = pc.is_in(vocabulary, pa.array(lexicon.words, pa.string()))
    stems = pa.array(lexicon.stems, pa.string())
    for length in set(map(len, lexicon.stems)):
        mask = pc.or_(
            mask, pc.is_in(pc.utf8_slice_codeunits(vocabulary, 0, length), stems)
        )
    return mask.to_numpy(zero_copy_only=False)
