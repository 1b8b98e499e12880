"""Detect credentials and use ownership counts to distinguish live secrets from examples.

A key from a tutorial appears under many owners, while a leaked key appears under one or two. Each
candidate is therefore hashed, and the distinct repositories and owners per hash are counted across
the corpus. Only hashes and positions are shuffled or stored, never the credentials themselves.

This module uses only built-in Spark functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import column, text_key
from tillroll.operators.joins import join_lookup, join_skewed
from tillroll.workspace import materialise


@dataclass(frozen=True)
class Detector:
    """A regex rule whose leftmost, non-overlapping matches are candidate credentials.

    Attributes:
        group: capture group containing the credential. It must be at the end of the match.
        min_length: minimum credential length. Matches with a shorter credential are dropped.
        is_base: whether candidates are always reported. If false, only live ones are reported.
        is_telling: whether format or context alone identifies a match as a credential. If false,
            the value must mix uppercase, lowercase and digits, or be matched elsewhere by a
            detector with this flag set.
        clues: substrings used as a prefilter that is much cheaper than the regex. Every match
            must contain at least one.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    is_base: bool = False
    is_telling: bool = True
    clues: tuple[str, ...] = ("",)


# Documented prefixes of common service tokens and JSON Web Tokens.
_PREFIXES = (
    "gh[opsur]_|github_pat_|glpat-|xox[abpr]-|[rs]k_live_|sk-|AIza|ASIA|hf_|npm_|eyJ"
)
_PREFIX_HINTS = ("_", "-", "AIza", "ASIA", "eyJ")

DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        is_base=True,
        clues=(":", "="),
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", is_base=True, clues=("AKIA",)),
    Detector("hex", "[0-9a-f]{24,}", is_base=True),
    Detector(
        "service", rf"(?<![\w-])(?:{_PREFIXES})[\w.-]{{15,}}\w", clues=_PREFIX_HINTS
    ),
    Detector("url", r"://[^\s/:@]+:([^\s/@]{6,})(?=@)", group=1, clues=("://",)),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s+([\w+/=\r\n]{40,})",
        group=1,
        clues=("-----",),
    ),
    Detector("bare", r"(?<!\p{Alnum})\p{Alnum}{16,}", is_telling=False),
)

# Placeholder credentials commonly used in documentation.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|change_?me|your|redacted|test|xxxx|123456"
)
_ALPHABET = string.ascii_letters + string.digits
_DISTINCT_CHARS_THRESHOLD = 10


def find_secrets(
    documents: DataFrame,
    repository_column: str = "doc_id",
    owner_column: str = "source",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Add a ``secrets`` array to each row, sorted by start offset and then by detector order.

    Each element has ``kind``, the match's ``start`` and ``end`` (in code points, end exclusive),
    ``is_base``, the credential's ``value_hash``, ``first_byte`` and ``end_byte``, its counts of
    distinct ``repositories`` and ``owners``, and a ``verdict``:

    - ``example``: found under at least ``min_example_owners`` owners and in at least
      ``min_example_repositories`` repositories;
    - ``live``: below either threshold, and looks random;
    - ``inert``: below either threshold, but is a placeholder or an ordinary word.

    Null or empty texts have no secrets; all others are scanned in full. Null owners count as one
    owner, and an owner's null repositories as one repository. Duplicate rows get identical results
    and are counted once.
    """
    ownership_columns = (
        column(owner_column).alias("owner"),
        column(repository_column).alias("repository"),
    )
    matches = materialise(
        _find_matches(documents.select("text", *ownership_columns), detectors)
    )
    ownership = _aggregate_ownership(
        matches.filter("is_candidate"), min_example_owners, min_example_repositories
    )
    classified = join_lookup(
        _compute_match_positions(matches).filter("is_candidate"),
        ownership,
        ["value_hash"],
    )
    secret = F.struct(
        *(
            "start",
            "rank",
            "end",
            "kind",
            "is_base",
            "verdict",
            "repositories",
            "owners",
        ),
        *("value_hash", "first_byte", "end_byte"),
    )
    findings = (
        _select_findings(classified)
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    )
    row = F.struct(*map(column, documents.drop("secrets").columns)).alias("row")
    joined = join_skewed(
        documents.select(row, text_key().alias("text_key")), findings, ["text_key"]
    )
    return joined.select("row.*", F.coalesce("secrets", F.array()).alias("secrets"))


def mask_secrets(scanned: DataFrame, keep_examples: bool = False) -> DataFrame:
    """Replace each credential reported by `find_secrets` with a verdict tag like ``<LIVE_KEY>``.

    Overlapping credentials share one mask. Null texts and texts without credentials are unchanged.
    """

    def to_redaction(secret: Column) -> Column:
        mask = F.concat(F.lit("<"), F.upper(secret.verdict), F.lit("_KEY>"))
        return F.struct(
            secret.first_byte.alias("first"),
            secret.end_byte.alias("end"),
            mask.alias("mask"),
        )

    secrets_to_mask = F.filter(
        "secrets", lambda s: (s.verdict != "example") | F.lit(not keep_examples)
    )
    mask_inputs = F.struct(
        F.col("text").cast("binary").alias("bytes"),
        F.sort_array(F.transform(secrets_to_mask, to_redaction)).alias("cuts"),
        F.array_prepend(
            F.sort_array(secrets_to_mask.end_byte), F.lit(0).cast("long")
        ).alias("ends"),
    )

    # Starts and ends are sorted independently, so a start at or after the previous end begins a
    # new masked span.
    def apply_masks(inputs: Column) -> Column:
        def mask_segment(redaction: Column, index: Column) -> Column:
            previous_end = inputs.ends[index]
            gap = F.substring(
                inputs.bytes, previous_end + 1, redaction["first"] - previous_end
            ).cast("string")
            return F.when(
                redaction["first"] >= previous_end, F.concat(gap, redaction["mask"])
            )

        tail = F.substr(inputs.bytes, F.element_at(inputs.ends, -1) + 1).cast("string")
        return F.concat(F.array_join(F.transform(inputs.cuts, mask_segment), ""), tail)

    # Wrap the inputs in a single-element array so Spark evaluates them only once per row.
    return scanned.withColumn("text", F.transform(F.array(mask_inputs), apply_masks)[0])


def _find_matches(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per detector match, with its offset from that detector's previous match."""

    def apply_detector(rank: int, detector: Detector) -> Column:
        pattern = F.lit(detector.pattern)
        parts = F.arrays_zip(
            F.split("text", pattern).alias("gap"),
            F.regexp_extract_all("text", pattern, 0).alias("match"),
            F.regexp_extract_all("text", pattern, detector.group).alias("value"),
        )
        field_names = ("kind", "min_length", "is_base", "is_telling")
        metadata = (F.lit(getattr(detector, name)).alias(name) for name in field_names)
        hit = F.struct(F.lit(rank).alias("rank"), *metadata, parts.alias("parts"))
        passes_prefilter = reduce(
            or_, (F.col("text").contains(hint) for hint in detector.clues)
        )
        return F.when(passes_prefilter & F.rlike("text", pattern), hit)

    value = F.col("value")
    all_hits = F.array_compact(
        F.array(*(apply_detector(*entry) for entry in enumerate(detectors)))
    )
    has_mixed_chars = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    return (
        texts.select(text_key().alias("text_key"), "owner", "repository", "text")
        .select("text_key", "owner", "repository", F.inline(all_hits))
        .select("*", F.posexplode("parts").alias("index", "part"))
        .select("*", "part.*")
        .filter(value.isNotNull())
        .select(
            *("text_key", "owner", "repository", "rank", "kind", "is_base", "index"),
            (F.length("gap") + F.length("match")).alias("advance"),
            (F.octet_length("gap") + F.octet_length("match")).alias("byte_advance"),
            F.length("match").alias("length"),
            F.octet_length(value).alias("value_bytes"),
            F.sha2(value, 256).alias("value_hash"),
            (F.length(value) >= F.col("min_length")).alias("is_candidate"),
            (_looks_random(value) & (F.col("is_telling") | has_mixed_chars)).alias(
                "looks_live"
            ),
        )
    )


def _looks_random(value: Column) -> Column:
    num_distinct_chars = F.size(
        F.filter(F.lit(list(_ALPHABET)), lambda char: value.contains(char))
    )
    return (
        (
            num_distinct_chars
            >= F.least(F.length(value) / 2, F.lit(_DISTINCT_CHARS_THRESHOLD))
        )
        & value.rlike("[A-Za-z]")
        & ~value.rlike("^[A-Z]?[a-z_.-]+$")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _aggregate_ownership(
    candidates: DataFrame, min_owners: int, min_repositories: int
) -> DataFrame:
    is_example = (F.col("owners") >= min_owners) & (
        F.col("repositories") >= min_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("inert")
    )
    return (
        candidates.groupBy("value_hash")
        .agg(
            F.count_distinct(F.struct("owner", "repository")).alias("repositories"),
            F.count_distinct(F.struct("owner")).alias("owners"),
            F.bool_or("looks_live").alias("looks_live"),
        )
        .select("value_hash", "repositories", "owners", verdict.alias("verdict"))
    )


def _compute_match_positions(matches: DataFrame) -> DataFrame:
    """Compute each match's character and byte offsets, once per distinct text."""
    cumulative_window = Window.partitionBy("text_key", "rank").orderBy("index")
    end = F.sum("advance").over(cumulative_window)
    end_byte = F.sum("byte_advance").over(cumulative_window)
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumns({"end": end, "end_byte": end_byte})
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("first_byte", F.col("end_byte") - F.col("value_bytes"))
    )


def _select_findings(classified: DataFrame) -> DataFrame:
    """Keep all base candidates, plus live ones not already covered by another reported match."""
    preceding_window = (
        Window.partitionBy("text_key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        classified.filter(F.col("is_base") | (F.col("verdict") == "live"))
        .withColumn(
            "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .filter(F.col("is_base") | (F.col("end") > F.col("covered")))
    )
