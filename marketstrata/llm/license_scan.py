"""Detect license notices and SPDX tags with a single Aho-Corasick automaton and no shuffle."""

from collections.abc import Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketstrata.llm.arrays import offsets_from_sizes
from marketstrata.llm.corpus import doc_id, text_bytes
from marketstrata.llm.license_terms import (
    UNKNOWN,
    LicenseTerms,
    evaluate,
    score_license,
    to_postfix,
)
from marketstrata.llm.texts import (
    PUNCTUATION,
    Batches,
    Words,
    as_bytes,
    slices,
    split_words,
)

# Maps common notice phrases (lowercase, without punctuation) to license labels.
NOTICE_PHRASES = {
    "all rights reserved": "reserved",
    "proprietary and confidential": "proprietary",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
}
TAG_PHRASE = "spdx license identifier"
MALFORMED_TAG = LicenseTerms(frozenset({"malformed-spdx"}), UNKNOWN)

_NOTICE_TYPE = pa.struct(
    {
        "phrase": pa.string(),
        "word": pa.int64(),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)}
)


def _build_automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*phrases, TAG_PHRASE):
        # Decode as Latin-1 because texts are searched with one character per byte.
        automaton.add_word(
            f" {phrase} ".encode().decode("latin-1"), (phrase, phrase.count(" ") + 1)
        )
    automaton.make_automaton()
    return automaton


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, words: Words
) -> list[tuple[int, int, int, str]]:
    """Return (row, start word, end word, phrase) for matches within a single text, sorted by start, longest first."""
    word_bounds = offsets_from_sizes(words.lengths)
    delimited_bytes = np.insert(words.data[words.in_word], word_bounds, ord(" "))
    space_offsets = word_bounds + np.arange(len(word_bounds))
    matches = []
    for end_offset, (phrase, num_words) in automaton.iter(
        delimited_bytes.tobytes().decode("latin-1")
    ):
        end = int(np.searchsorted(space_offsets, end_offset))
        row = int(np.searchsorted(words.bounds, end)) - 1
        if end - num_words >= words.bounds[row]:
            matches.append((row, end - num_words, end, phrase))
    return sorted(matches, key=lambda match: (match[1], -match[2]))


def _parse_spdx_tag(text: str, position: int) -> LicenseTerms:
    postfix = to_postfix(text, position + 1) if text.startswith(":", position) else None
    return evaluate(postfix) if postfix else MALFORMED_TAG


def _scan(phrases: Mapping[str, str], batches: Batches) -> Batches:
    automaton = _build_automaton(phrases)
    for batch in slices(batches):
        words = split_words(batch["text"], PUNCTUATION)
        text_bounds = as_bytes(batch["text"]).bounds
        notices = [[] for _ in range(batch.num_rows)]
        tagged_texts = {}
        max_end = 0
        for row, start, end, phrase in _find_phrase_matches(automaton, words):
            if phrase == TAG_PHRASE:
                if row not in tagged_texts:
                    tagged_texts[row] = (
                        words.data[text_bounds[row] : text_bounds[row + 1]]
                        .tobytes()
                        .decode("latin-1")
                    )
                terms = _parse_spdx_tag(
                    tagged_texts[row],
                    words.begins[end - 1] + words.lengths[end - 1] - text_bounds[row],
                )
            else:
                terms = LicenseTerms(
                    frozenset({phrases[phrase]}), score_license(phrases[phrase])
                )
            score = terms.score if end > max_end else None
            notices[row].append(
                (phrase, start - int(words.bounds[row]), sorted(terms.labels), score)
            )
            max_end = max(max_end, end)
        yield pa.record_batch(
            [batch["doc_id"], np.diff(words.bounds), notices], schema=_RESULT_SCHEMA
        )


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, license ``notices``, sorted ``labels`` and ``score``.

    Texts are ASCII-lowercased and split on non-alphanumeric ASCII characters. Each notice is
    (phrase, word, labels, score), where ``word`` is a zero-based offset. A notice contained in a longer
    one, such as "cc by" in "cc by nc", has a null score. A text takes the score of its most restrictive
    notice, from 0 (all rights reserved) to 1 (public domain), or 0.5 if it has no notices.

    Texts are not truncated. Null and empty texts have no words, null ids are preserved, and duplicate
    rows get identical results. Empty input produces an empty result.
    """
    scanned = docs.select(doc_id(), text_bytes()).mapInArrow(
        partial(_scan, dict(phrases)), from_arrow_schema(_RESULT_SCHEMA)
    )
    labels = F.sort_array(F.array_distinct(F.flatten("notices.labels")))
    return scanned.withColumns(
        {
            "labels": labels,
            "score": F.coalesce(F.array_min("notices.score"), F.lit(UNKNOWN)),
        }
    )
