"""Finding credentials by their patterns and by their randomness. Built-in functions only.

Every long token in a known encoding is put to a battery of randomness tests. The tokens that the
battery shows to be orderly are dismissed, and the others are reported. What counts as shown is
decided over the whole corpus by the Benjamini-Hochberg rule, separately for each encoding and each
doubling of length, so that the certainty of long tokens does not get short keys dismissed.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.functions.arrays import let, make_struct
from marketstrata.llm.corpus import doc_id, text_or_empty
from marketstrata.llm.randomness import infer_encoding, randomness_p_value
from marketstrata.sources.scratch import materialize_as_parquet


@dataclass(frozen=True)
class SecretPattern:
    """A match is a secret, and is reported whole, if its ``group`` has ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
RANDOM = "random"
FALSE_DISCOVERY_RATE = 0.02

_TOKEN_PATTERN = SecretPattern(RANDOM, "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
# Letters of one case or digits alone are a word or a number, not an encoding.
_WORD_OR_NUMBER = "^(?:[A-Z]?[a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+)$"
# P-values are rounded up to a level 2 ** (-n / 8), so that their histogram has a fixed size.
_LEVELS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-64
_SUM_BLOCK_SIZE = 128


def _partial_sums(values: Column) -> Column:
    return F.aggregate(
        values,
        F.lit([0]),
        lambda sums, value: F.array_append(sums, F.element_at(sums, -1) + value),
    )


def _running_totals(values: Column) -> Column:
    """The sum up to each element. Appending copies an array, so long arrays are summed in blocks."""
    firsts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK_SIZE))

    def joined(blocks: Column) -> Column:
        before = F.slice(
            _partial_sums(F.transform(blocks, lambda sums: F.element_at(sums, -1))),
            1,
            F.size(blocks),
        )
        shifted = F.zip_with(
            blocks, before, lambda sums, base: F.transform(sums, lambda one: one + base)
        )
        return F.flatten(
            F.transform(shifted, lambda sums: F.slice(sums, 2, _SUM_BLOCK_SIZE))
        )

    return let(
        F.transform(
            firsts, lambda first: _partial_sums(F.slice(values, first, _SUM_BLOCK_SIZE))
        ),
        joined,
    )


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """The ``value``, ``start`` and ``end`` of a pattern's secrets, among its leftmost matches without overlap."""

    def long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], pattern.regex, pattern.group))
            >= pattern.min_length
        )

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        ends = let(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _running_totals,
        )
        found = F.zip_with(
            matches,
            ends,
            lambda match, end: make_struct(
                value=match, start=end - F.length(match), end=end
            ),
        )
        return F.when(F.size(matches) > 0, F.filter(found, long_enough)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(pattern.regex), 0), located)


def _score_tokens(text: Column) -> Column:
    """The ``start``, ``end``, ``stratum`` and p-value ``level`` of every token in a known encoding."""

    def tested(token: Column, encoding: Column) -> Column:
        p_value = F.greatest(
            randomness_p_value(token["value"], encoding["alphabet"]),
            F.lit(_MIN_P_VALUE),
        )
        stratum = F.concat_ws(
            ":", encoding["name"], F.length(F.bin(token["end"] - token["start"]))
        )
        level = F.floor(-F.log2(p_value) * _LEVELS_PER_HALVING)
        result = make_struct(
            start=token["start"], end=token["end"], stratum=stratum, level=level
        )
        return F.when(encoding.isNotNull(), result)

    tokens = F.filter(
        _find_matches(text, _TOKEN_PATTERN),
        lambda token: ~token["value"].rlike(_WORD_OR_NUMBER),
    )
    results = F.transform(
        tokens,
        lambda token: let(infer_encoding(token["value"]), partial(tested, token)),
    )
    return F.filter(results, lambda result: result.isNotNull())


def compute_rejection_levels(tokens: DataFrame, rate: float) -> dict[str, int]:
    """Benjamini-Hochberg for each ``stratum``: the least ``level`` whose tokens count as orderly.

    There is at most one entry for each encoding and each doubling of length.
    """
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy(F.desc("level"))) / F.sum("count").over(
        stratum
    )
    histogram = tokens.groupBy("stratum", "level").count().withColumn("share", share)
    passing = histogram.where(
        F.pow(2.0, -F.col("level") / _LEVELS_PER_HALVING) <= rate * F.col("share")
    )
    return dict(passing.groupBy("stratum").agg(F.min("level")).collect())


def _spans(found: Column, rank: int) -> Column:
    return F.transform(
        found,
        lambda one: make_struct(start=one["start"], rank=F.lit(rank), end=one["end"]),
    )


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """For each row: ``doc_id`` and ``secrets``, a list of (kind, start, end) in code points, end exclusive.

    The kinds are those of ``PATTERNS`` and then ``random``; the list is ordered by start and then by
    kind, and kinds may overlap. Of the tokens that the battery dismisses, an expected share of at
    most ``false_discovery_rate`` were in fact random. A pattern's match is never dismissed.

    Texts are scanned whole. Null and empty ones have no secrets, null ids are passed on, repeated
    rows are reported alike, and no rows give no rows.
    """
    text = F.col("text")
    patterned = F.concat(
        *(
            _spans(_find_matches(text, pattern), rank)
            for rank, pattern in enumerate(PATTERNS)
        )
    )
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    tokens = _score_tokens(text).alias("tokens")
    scanned = materialize_as_parquet(
        texts.select("doc_id", patterned.alias("patterned"), tokens), "secrets"
    )

    levels = compute_rejection_levels(
        scanned.select(F.inline("tokens")), false_discovery_rate
    )
    limits = F.create_map(*map(F.lit, chain(*levels.items()))).cast("map<string,long>")
    random = F.filter(
        "tokens",
        lambda token: F.coalesce(
            token["level"] < limits[token["stratum"]], F.lit(True)
        ),
    )
    kinds = F.lit([*(pattern.kind for pattern in PATTERNS), RANDOM])
    secrets = F.transform(
        F.sort_array(F.concat("patterned", _spans(random, len(PATTERNS)))),
        lambda span: make_struct(
            kind=kinds[span["rank"]], start=span["start"], end=span["end"]
        ),
    )
    return scanned.select("doc_id", secrets.alias("secrets"))
