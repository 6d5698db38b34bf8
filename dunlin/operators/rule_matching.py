"""Match rows against a table of rules using the counting algorithm (Yan and Garcia-Molina, 1994).

Rules are exploded into an index of individual conditions. Each field of a row probes that index, and a rule matches
when the number of satisfied conditions equals its condition count. Rules are never compiled to expressions, so the
query plan is the same for forty rules as for a million, and a rule that filters on one client or sector only incurs
work for those rows.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from dunlin.operators.frames import join_lookup, summarise, with_sql

# Maps condition name suffixes to comparison operators. A field name without a suffix tests for equality.
COMPARISONS = {"gte": ">=", "lte": "<=", "gt": ">", "lt": "<", "ne": "!="}

# Synthetic field added to every row, so that a rule with no conditions matches all rows.
_WILDCARD = "*"


def build_condition_index(
    rules: DataFrame, suffixes: Iterable[str] = tuple(COMPARISONS)
) -> DataFrame:
    """Explode each ``rule``'s JSON ``conditions`` into one row per condition, with the condition count as ``needed``.

    Booleans are cast to 1 and 0. A rule whose conditions are not a JSON object is dropped, so it never matches.
    Only the given ``suffixes`` denote comparisons; any other suffix is treated as part of the field name.
    """
    name_pattern = f"(?s)^(.*?)(?:_({'|'.join(suffixes)}))?$"
    parsed = rules.selectExpr(
        "rule", "try_cast(try_parse_json(conditions) AS map<string, variant>) AS asked"
    )
    normalised = with_sql(
        parsed, asked=f"if(size(asked) = 0, map('{_WILDCARD}', parse_json('1')), asked)"
    )
    return normalised.selectExpr(
        "rule", "size(asked) AS needed", "explode(asked) AS (name, value)"
    ).selectExpr(
        "rule",
        "needed",
        f"regexp_extract(name, '{name_pattern}', 1) AS field",
        f"regexp_extract(name, '{name_pattern}', 2) AS comparison",
        "if(schema_of_variant(value) = 'STRING', string(value), NULL) AS bound_text",
        "if(schema_of_variant(value) = 'STRING', NULL, try_cast(value AS double)) AS bound_number",
    )


def match_rules(facts: DataFrame, key: str, index: DataFrame) -> DataFrame:
    """Return one row per ``key`` and matching ``rule``, with the fields the rule evaluated as JSON ``evidence``.

    All other columns of ``facts`` are treated as fields. A condition fails if its field is unknown or null, or if it
    compares a string with a number.
    """
    field_exprs = [f"'{_WILDCARD}', string(NULL), 1D"]
    for name, dtype in facts.drop(key).dtypes:
        field_exprs.append(
            f"'{name}', {name}, NULL"
            if dtype == "string"
            else f"'{name}', NULL, double({name})"
        )
    # When the index is small enough to broadcast, the aggregation reuses this partitioning and needs no extra shuffle.
    repartitioned = facts.repartition(key)
    field_values = repartitioned.selectExpr(
        key,
        f"stack({len(field_exprs)}, {', '.join(field_exprs)}) AS (field, text, number)",
    )

    # Equality conditions are keyed by value, so they only join to rows with that value. Adding 0 normalises -0 to 0.
    value_key_sql = "coalesce('text ' || {}, 'number ' || ({} + 0))".format
    probes = with_sql(
        field_values,
        entry=f"explode(array({value_key_sql('text', 'number')}, 'comparison'))",
    )
    keyed_index = with_sql(
        index,
        entry=f"if(comparison = '', {value_key_sql('bound_text', 'bound_number')}, 'comparison')",
    )
    when_clauses = (
        "WHEN '{0}' THEN text {1} bound_text OR number {1} bound_number".format(*c)
        for c in COMPARISONS.items()
    )
    satisfied = probes.join(keyed_index, ["field", "entry"]).filter(
        f"CASE comparison {' '.join(when_clauses)} ELSE true END"
    )
    evidence_entries = (
        "array_sort(collect_set(struct(field, coalesce(text, string(number)))))"
    )
    match_counts = summarise(
        satisfied,
        key,
        "rule",
        "needed",
        met="count(*)",
        evidence=f"map_from_entries({evidence_entries})",
    )
    evidence_json = f"to_json(map_filter(evidence, (field, value) -> field != '{_WILDCARD}')) AS evidence"
    return match_counts.filter("met = needed").selectExpr(key, "rule", evidence_json)


def select_top_priority_rules(
    matches: DataFrame, key: str, rules: DataFrame
) -> DataFrame:
    """Return each ``key``'s number of ``matches`` and its highest-``priority`` match. Ties go to the lowest rule ID."""
    prioritised = join_lookup(
        matches, rules.select("rule", "priority"), "rule", how="inner"
    )
    best_match_expr = "max_by(struct(rule, evidence), struct(priority, ~rule))"
    return summarise(
        prioritised, key, matches="int(count(*))", best=best_match_expr
    ).select(key, "matches", "best.*")
