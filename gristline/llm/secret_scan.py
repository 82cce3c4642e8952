"""Detect credentials in text using only built-in Spark functions.

Three strong patterns are reported unconditionally. A credential often has other components that are inconclusive on
their own: a username or email address, a short password, a long opaque token, a service endpoint. These weak candidates
are range-joined to nearby matches and reported only when there is supporting evidence in the same scope.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    expr,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
)

from gristline.llm.frames import document_key, stage

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class DetectionRule(NamedTuple):
    """A rule that selects the leftmost non-overlapping matches of `pattern` whose capture `group` matches `check`."""

    name: str
    role: str | None
    strong: bool
    pattern: str
    group: int = 0
    check: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_SETTING = (
    rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)"
)
_PASSWORD_SETTING = rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret){_ASSIGNMENT}[^\s"',;]+"""
_USERNAME_SETTING = rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:user|client|account|app|key)_?id){_ASSIGNMENT}[\w.@+-]+"
_URL_OR_HOST = rf"""(?i)(?<![a-z0-9+])(?:[a-z][a-z0-9+]*+://[^\s"'<>]+|(?:host(?:name)?|server){_ASSIGNMENT}[\w.-]++(?!://))"""
_EMAIL_ADDRESS = r"(?<![\w.+:/-])[\w.+-]++@[\w-]++\.[\w.-]*\w"
_IP_ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?+(?!\.?\w)"
_LONG_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"

# Rule order breaks ties between spans with the same start offset.
DETECTION_RULES = (
    DetectionRule("assign", SECRET, True, _SECRET_SETTING, group=2, check=".{6}"),
    DetectionRule("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", SECRET, True, r"[0-9a-f]{24,}"),
    DetectionRule("password", SECRET, False, _PASSWORD_SETTING),
    DetectionRule(
        "opaque", SECRET, False, _LONG_TOKEN, check=r"^(?=.*\d)(?=.*[a-z]).*[A-Z]"
    ),
    DetectionRule("userinfo", SECRET, False, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)"),
    DetectionRule(
        "identifier", IDENTIFIER, False, f"{_USERNAME_SETTING}|{_EMAIL_ADDRESS}"
    ),
    DetectionRule("endpoint", ENDPOINT, False, f"{_URL_OR_HOST}|{_IP_ADDRESS}"),
)
STRONG_RULE_NAMES = tuple(rule.name for rule in DETECTION_RULES if rule.strong)

# A scope ends at a blank line or a section header such as `[default]`.
_SCOPE_END = DetectionRule(
    "scope", None, False, r"\n[ \t\r]*+(?=\n|\[[^\]\n]*+\][ \t\r]*+(?:\n|$))"
)
_SPAN_SCHEMA = "struct<kind: string, start: bigint, end: bigint>"


def find_secrets(documents: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return `doc_id` and the detected `spans` for every row, as (kind, start, end) with code point offsets.

    Each span covers its full match. Spans are sorted by start, then by `DETECTION_RULES` order. Strong matches are
    always reported. A weak match is reported if no strong match with the same role overlaps it and the following
    evidence occurs within `max_distance` code points in the same scope:

    - for a secret, an identifier (a `user:password@` needs only the endpoint that contains it);
    - for an identifier, a secret;
    - for an endpoint, a strong secret, a `user:password@`, or both a secret and an identifier.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows are preserved, and empty input
    returns an empty result.
    """
    texts = documents.select(
        document_key().alias("document"), coalesce("text", lit("")).alias("text")
    )
    # Weak matches always require a secret, so run the remaining rules only on texts with a secret or a strong match.
    primary_df = texts.withColumn(
        "leads", _match_rules(lambda rule: rule.strong or rule.role == SECRET)
    )
    context_matches = _match_rules(lambda rule: not rule.strong and rule.role != SECRET)
    matches = when(
        exists("leads", lambda match: match["passes"]), concat("leads", context_matches)
    )
    scanned = stage(
        primary_df.select("document", matches.alias("matches")), "secret-matches"
    )

    candidates = _locate_matches(scanned.filter("matches IS NOT NULL").distinct())
    findings = (
        candidates.filter("strong")
        .select("document", "start", "kind", "end")
        .unionByName(_linked(candidates, max_distance))
    )
    rule_names = array(*(lit(rule.name) for rule in DETECTION_RULES))
    sorted_spans = array_sort(collect_list(struct("start", "kind", "end")))
    spans = transform(
        sorted_spans,
        lambda span: struct(rule_names[span["kind"]], span["start"], span["end"]).cast(
            _SPAN_SCHEMA
        ),
    )
    spans_by_document = findings.groupBy("document").agg(spans.alias("spans"))
    joined = scanned.select("document").join(spans_by_document, "document", "left")
    return joined.select(
        "document.doc_id",
        coalesce("spans", array().cast(f"array<{_SPAN_SCHEMA}>")).alias("spans"),
    )


def _match_rules(predicate: Callable[[DetectionRule], bool]) -> Column:
    indexed_rules = enumerate([*DETECTION_RULES, _SCOPE_END])
    return concat(
        *(
            _match_rule(rule_index, rule)
            for rule_index, rule in indexed_rules
            if predicate(rule)
        )
    )


def _match_rule(rule_index: int, rule: DetectionRule) -> Column:
    """Return the length, preceding gap length and check result for each match of `rule` in `text`."""
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    pairs = arrays_zip(matches.alias("match"), split("text", rule.pattern).alias("gap"))

    def build_match_struct(pair: Column, match_index: Column) -> Column:
        group_text = (
            regexp_extract(pair["match"], rule.pattern, rule.group)
            if rule.group
            else pair["match"]
        )
        return struct(
            lit(rule_index).alias("kind"),
            match_index.alias("place"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            group_text.rlike(rule.check).alias("passes"),
        )

    match_structs = transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match_struct
    )
    return when(col("text").rlike(rule.pattern), match_structs).otherwise(array())


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match that passes its check, with its `start`, `end`, `scope`, `role` and `strong` flag."""
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("document", "kind").orderBy("place")
    )
    matches = (
        scanned.repartition("document")
        .select("document", inline("matches"))
        .withColumn("end", end)
    )
    spans = matches.filter("passes").withColumn("start", col("end") - col("length"))
    scope = count_if(col("kind") == len(DETECTION_RULES)).over(
        Window.partitionBy("document").orderBy("start")
    )
    rule_metadata = array(
        *(
            struct(lit(rule.role).alias("role"), lit(rule.strong).alias("strong"))
            for rule in DETECTION_RULES
        )
    )
    scoped = spans.withColumn("scope", scope).filter(col("kind") < len(DETECTION_RULES))
    enriched = scoped.select(
        "document",
        "scope",
        "kind",
        "start",
        "end",
        get(rule_metadata, "kind").alias("traits"),
    )
    return enriched.select("document", "scope", "kind", "start", "end", "traits.*")


def _linked(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak candidates that have supporting evidence nearby.

    The range join uses bins of `max_distance` code points to limit the number of pairs compared.
    """

    def explode_bins(margin: int) -> Column:
        bounds = (
            floor(offset / max(max_distance, 1))
            for offset in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(*bounds)).alias("bin")

    weak = candidates.filter(~col("strong")).select(
        "document", "scope", "kind", "start", "end", "role", explode_bins(max_distance)
    )
    other = struct("kind", "start", "end", "role", "strong").alias("other")
    pairs = weak.join(
        candidates.select("document", "scope", other, explode_bins(0)),
        ["document", "scope", "bin"],
    )
    pairs = pairs.filter(
        (col("other.start") <= col("end") + max_distance)
        & (col("start") <= col("other.end") + max_distance)
    )

    overlaps = (col("other.start") < col("end")) & (col("start") < col("other.end"))
    other_role = col("other.role")
    other_is_strong = col("other.strong")
    userinfo_index = [rule.name for rule in DETECTION_RULES].index("userinfo")
    evidence = pairs.groupBy("document", "start", "kind", "end", "role").agg(
        bool_or(overlaps & other_is_strong & (other_role == col("role"))).alias(
            "covered"
        ),
        bool_or(~overlaps & (other_role == SECRET)).alias("secret"),
        bool_or(~overlaps & (other_role == SECRET) & other_is_strong).alias(
            "strong_secret"
        ),
        bool_or(~overlaps & (other_role == IDENTIFIER)).alias("identifier"),
        bool_or(overlaps & (other_role == ENDPOINT)).alias("in_endpoint"),
        bool_or(overlaps & (col("other.kind") == userinfo_index)).alias(
            "holds_userinfo"
        ),
    )
    has_evidence = (
        when(col("kind") == userinfo_index, col("in_endpoint"))
        .when(col("role") == SECRET, col("identifier"))
        .when(col("role") == IDENTIFIER, col("secret"))
        .otherwise(expr("strong_secret OR holds_userinfo OR (secret AND identifier)"))
    )
    return evidence.filter(has_evidence & ~col("covered")).select(
        "document", "start", "kind", "end"
    )
