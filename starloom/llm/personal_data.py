"""Detect personal data (PII) by bootstrapping context patterns (Brin, 1998; Agichtein and Gravano, 2000).

The seeds are email addresses, IP addresses, card numbers and phone numbers in standard formats, plus identifiers
that follow a keyword such as "password". A pattern combines an identifier's surrounding words with its coarse
shape. Patterns and identifiers form a bipartite graph that is scored iteratively: a pattern's confidence is the
fraction of its identifiers known to be of one kind, and a trusted pattern propagates that kind to its other
identifiers, such as a phone number without a country code. Those in turn support further patterns.

All processing runs in the JVM, and the graph is stored in tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import first_match, unique_column_name
from starloom.llm.corpus import text_key, select_texts, text_or_empty, join_text_results
from starloom.llm.workspace import Workspace
from starloom.operators.joins import look_up

# Possessive quantifiers and lookbehinds do not affect matches. They avoid quadratic time and stack growth on long runs.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET_KEYWORDS = (
    "apikey",
    "passcode",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)

# At least six characters: digits with separators, or a single token containing a digit or an @.
_IDENTIFIER = (
    r"(?<![\w.%+@/-])"
    r"(?:[+(]?[0-9][0-9\x20()./-]{4,}[0-9](?![\w@])|(?=[A-Za-z_.%+/-]*+[0-9@])\w[\w.%+@/-]{4,}\w)"
)
_GENERIC_KIND = "identifier"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings. A pattern is trusted once it has min_support known identifiers and reaches min_confidence."""

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return doc_id and the PII spans for every row. Null or empty text has no spans.

    Each span has a kind, a start and exclusive end in code points, and a confidence. Standard-format matches come
    first, ordered by kind and start. Matches inferred from context follow, with their kind prefixed by "likely_".
    Confidence ties resolve to the alphabetically last kind. Use seeds to supply additional known identifiers as
    (value, kind) rows.
    """
    kind_position = F.array_position(F.lit(list(PII_PATTERNS)), F.col("kind"))
    kind_order = F.when(kind_position > 0, kind_position).otherwise(
        len(PII_PATTERNS) + 1
    )
    sorted_spans = F.array_sort(
        F.collect_list(
            F.struct(kind_order.alias("order"), "kind", "start", "end", "confidence")
        )
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("order"))
    docs_with_spans = join_text_results(
        select_texts(docs),
        _detect_spans(docs, config, seeds).groupBy("text_key").agg(spans),
        "spans",
    )
    return docs_with_spans.select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Replace PII in the text column with placeholders such as [EMAIL], preserving all rows and nulls.

    Overlapping spans are merged and use the placeholder of the earliest span, with ties going to the longest.
    """
    span_window = Window.partitionBy("text_key").orderBy("start", F.desc("end"), "kind")
    prev_max_end = F.coalesce(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    edit = F.when(
        F.col("start") >= F.col("covered"), F.struct("start", "covered", "kind")
    )
    edits = (
        _detect_spans(docs, config, seeds)
        .withColumn("covered", prev_max_end)
        .groupBy("text_key")
        .agg(
            F.struct(
                F.array_sort(F.collect_list(edit)).alias("marks"),
                F.max("end").alias("end"),
            )
        )
    )
    edits_col = unique_column_name("edits", docs)

    def apply_edits(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column) -> Column:
            return F.concat(
                slice_text(span["covered"], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        redacted_prefix = F.array_join(
            F.transform(F.col(edits_col)["marks"], render_segment), ""
        )
        return F.concat(
            redacted_prefix, slice_text(F.col(edits_col)["end"], F.size(chars))
        )

    # Split the text once. A substring per placeholder would rescan code points from the start every time.
    redacted_text = F.transform(F.array(F.split("text", "")), apply_edits)[0]
    candidates = join_text_results(
        docs.filter(_may_have_identifiers()), edits, edits_col
    )
    redacted = candidates.withColumn(
        "text",
        F.when(F.col(edits_col).isNotNull(), redacted_text).otherwise(F.col("text")),
    )
    return redacted.drop(edits_col).union(docs.filter(~_may_have_identifiers()))


def _may_have_identifiers() -> Column:
    return text_or_empty().rlike("[0-9@]")


def _detect_spans(
    docs: DataFrame, config: BootstrapConfig, extra_seeds: DataFrame | None
) -> DataFrame:
    """Return text_key, kind, start, end and confidence for every PII span in the distinct texts."""
    with Workspace(docs.sparkSession, "personal-data") as workspace:
        matches = workspace.store(_with_standard_kind(_extract_matches(docs)))
        mentions = matches.filter(F.col("kind") == _GENERIC_KIND)
        seed_kind = F.coalesce(
            "standard_kind", F.when(F.get("before", 0).isin(*SECRET_KEYWORDS), "secret")
        )
        seeds = mentions.select("value", seed_kind.alias("kind"))
        if extra_seeds is not None:
            seeds = seeds.union(extra_seeds.select("value", "kind"))
        labeled = _bootstrap(
            _build_pattern_edges(mentions, config, workspace),
            seeds.dropna(),
            config,
            workspace,
        )

        unclassified = mentions.filter(F.col("standard_kind").isNull()).select(
            "text_key", "start", "end", "value"
        )
        inferred_spans = look_up(unclassified, labeled, ["value"], "inner").withColumn(
            "kind", F.concat(F.lit("likely_"), "kind")
        )
        standard_spans = matches.filter(F.col("kind") != _GENERIC_KIND).withColumn(
            "confidence", F.lit(1.0)
        )
        columns = ["text_key", "kind", "start", "end", "confidence"]
        return workspace.result(
            standard_spans.select(columns).union(inferred_spans.select(columns))
        )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract valid standard-format matches and all identifiers, with context words on each side, nearest first."""

    def split_into_segments(pattern: str) -> Column:
        values = F.regexp_extract_all("text", F.lit(pattern), 0)
        return F.arrays_zip(
            F.split("text", pattern).alias("gap"), values.alias("value")
        )

    patterns = {**PII_PATTERNS, _GENERIC_KIND: _IDENTIFIER}
    segments_by_kind = F.map_from_arrays(
        F.lit(list(patterns)), F.array(*map(split_into_segments, patterns.values()))
    )
    gap = F.col("step.gap")
    context_chars = F.lit(_CONTEXT_CHARS)
    segments = (
        select_texts(docs.filter(_may_have_identifiers()))
        .withColumn("text_key", text_key())
        .select("text_key", F.explode(segments_by_kind).alias("kind", "steps"))
        .filter(F.size("steps") > 1)
        .select("text_key", "kind", F.posexplode("steps").alias("place", "step"))
        .withColumns(
            {
                "skipped": F.length(gap),
                "gap_start": F.left(gap, context_chars),
                "gap_end": F.right(gap, context_chars),
            }
        )
        .select(
            "text_key", "kind", "place", "step.value", "skipped", "gap_start", "gap_end"
        )
        .distinct()
        .repartition("text_key")
    )
    segment_window = Window.partitionBy("text_key", "kind").orderBy("place")
    end = F.sum(F.col("skipped") + F.length("value")).over(segment_window).cast("int")
    return segments.select(
        "text_key",
        "kind",
        "value",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        F.slice(F.reverse(_extract_words(F.col("gap_end"))), 1, 2).alias("before"),
        F.slice(_extract_words(F.lead("gap_start").over(segment_window)), 1, 2).alias(
            "after"
        ),
    ).filter(F.col("value").isNotNull() & _is_valid(F.col("kind"), F.col("value")))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(
            kind == "card",
            F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _with_standard_kind(matches: DataFrame) -> DataFrame:
    """Add standard_kind, the kind of an overlapping standard-format match, if any."""
    text_window = Window.partitionBy("text_key")
    is_standard = F.col("kind") != _GENERIC_KIND
    preceding = F.max(F.when(is_standard, F.struct("end", "kind"))).over(
        text_window.orderBy("start")
    )
    following = F.min(F.when(is_standard, F.struct("start", "kind"))).over(
        text_window.orderBy(F.desc("start"))
    )
    kind = F.when(preceding["end"] > F.col("start"), preceding["kind"]).when(
        following["start"] < F.col("end"), following["kind"]
    )
    return matches.withColumn("standard_kind", kind)


def _build_pattern_edges(
    mentions: DataFrame, config: BootstrapConfig, workspace: Workspace
) -> DataFrame:
    """Build the (pattern, value) edge list, with each pattern's distinct value count in the reach column."""
    value = F.col("value")
    shape = first_match(
        {"<address>": value.contains("@"), "<code>": value.rlike("[A-Za-z]")},
        "<number>",
    )
    (left, far_left), (right, far_right) = (
        [F.get(side, 0), F.get(side, 1)] for side in ("before", "after")
    )
    contexts = [
        (left, shape),
        (far_left, F.lit(" "), left, shape),
        (left, shape, right),
    ]
    contexts.append((shape, right, F.lit(" "), far_right))
    patterns = F.array_compact(F.array(*(F.concat(*parts) for parts in contexts)))
    edges = workspace.store(
        mentions.select(F.explode(patterns).alias("pattern"), value).distinct()
    )
    value_counts = (
        edges.groupBy("pattern")
        .agg(F.count("*").alias("reach"))
        .filter(F.col("reach") > config.min_support)
    )
    return workspace.store(look_up(edges, value_counts, ["pattern"], "inner"))


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig, workspace: Workspace
) -> DataFrame:
    """Propagate seed labels and return every labeled value with its kind and confidence.

    Stops at the iteration limit, or earlier if an iteration labels no new values.
    """
    labeled = workspace.store(
        _select_most_confident(seeds.withColumn("confidence", F.lit(1.0)), "value")
    )
    num_labeled = labeled.count()
    for _ in range(config.iterations):
        # Smooth with one negative pseudocount to avoid overconfidence in patterns with few identifiers.
        confidence = F.sum("confidence") / (F.col("reach") + 1)
        trusted_patterns = (
            look_up(edges, labeled, ["value"], "inner")
            .groupBy("pattern", "reach", "kind")
            .agg(
                F.count("*").alias("support"),
                F.round(confidence, 9).alias("confidence"),
            )
            .filter(
                (F.col("support") >= config.min_support)
                & (F.col("confidence") >= config.min_confidence)
            )
        )
        inferred = look_up(
            edges,
            _select_most_confident(trusted_patterns, "pattern"),
            ["pattern"],
            "inner",
        )
        labeled = workspace.store(
            _select_most_confident(
                labeled.union(inferred.select(labeled.columns)), "value"
            )
        )
        num_labeled, prev_num_labeled = labeled.count(), num_labeled
        if num_labeled == prev_num_labeled:
            break
    return labeled


def _select_most_confident(df: DataFrame, key: str) -> DataFrame:
    best = df.groupBy(key).agg(F.max(F.struct("confidence", "kind")).alias("best"))
    return best.select(key, "best.kind", "best.confidence")
