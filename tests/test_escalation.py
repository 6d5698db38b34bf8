"""Test table-driven rule matching against a brute-force reference implementation."""

import json
import operator
import random

import pytest
from dunlin.functions.actions import ACTIONS
from dunlin.functions.escalation_matrix import build_default_matrix
from dunlin.operators.frames import create_small_table
from dunlin.operators.rule_matching import (
    build_condition_index,
    select_top_priority_rules,
    match_rules,
)
from dunlin.plans.operations.escalation import RULE_FIELDS, escalation_matrix_actions

OPERATORS_BY_SUFFIX = {
    "_gte": operator.ge,
    "_lte": operator.le,
    "_gt": operator.gt,
    "_lt": operator.lt,
    "_ne": operator.ne,
}


def parse_condition(condition):
    suffix = next(
        (suffix for suffix in OPERATORS_BY_SUFFIX if condition.endswith(suffix)), ""
    )
    return condition.removesuffix(suffix), OPERATORS_BY_SUFFIX.get(suffix, operator.eq)


def holds(row, condition, operand):
    field, compare = parse_condition(condition)
    value = row.get(field)
    return (
        value is not None
        and isinstance(value, str) == isinstance(operand, str)
        and compare(value, operand)
    )


def test_rule_matching_agrees_with_reference_for_thousands_of_rules(spark):
    rng = random.Random(0)
    values_by_field = {
        "amount": [0.0, -0.0, 0.7, 1e21, 2.0],
        "flag": [True, False],
        "name": ["a", "b", "2.0", ""],
    }
    rows = [
        {"id": n}
        | {
            field: rng.choice([*values, None])
            for field, values in values_by_field.items()
        }
        for n in range(150)
    ]
    operands = [0, 0.7, 1, 2, 1e21, True, "a", "2.0", ""]
    condition_keys = [
        field + suffix
        for field in (*values_by_field, "unknown")
        for suffix in ("", *OPERATORS_BY_SUFFIX)
    ]
    rules = {
        rule_id: (
            rng.randrange(500),
            {
                key: rng.choice(operands)
                for key in rng.sample(condition_keys, rng.randint(1, 3))
            },
        )
        for rule_id in range(-5, 3000)
    }
    rules[-9] = (-1, {})
    expected = {}
    for row in rows:
        matched_ids = [
            rule_id
            for rule_id, (_, conditions) in rules.items()
            if all(holds(row, *condition) for condition in conditions.items())
        ]
        top_rule_id = max(
            matched_ids, key=lambda rule_id: (rules[rule_id][0], -rule_id)
        )
        expected[row["id"]] = (
            len(matched_ids),
            top_rule_id,
            {parse_condition(key)[0] for key in rules[top_rule_id][1]},
        )

    valid_rules = [
        (rule_id, priority, json.dumps(conditions))
        for rule_id, (priority, conditions) in rules.items()
    ]
    malformed_rules = [
        (5000, 999, "{unclosed"),
        (5001, 999, "[1]"),
        (5002, 999, None),
        (5003, 999, '{"amount": null}'),
    ]
    rules_df = create_small_table(
        spark,
        valid_rules + malformed_rules,
        "rule bigint, priority int, conditions string",
    )
    facts_df = create_small_table(
        spark,
        (row.values() for row in rows),
        "id int, amount double, flag boolean, name string",
    )
    actual = select_top_priority_rules(
        match_rules(facts_df, "id", build_condition_index(rules_df)), "id", rules_df
    ).collect()
    assert {
        row.id: (row.matches, row.rule, set(json.loads(row.evidence))) for row in actual
    } == expected


def test_default_matrix_references_only_known_fields_and_actions(spark):
    rules = build_default_matrix(spark).collect()
    assert (
        len({rule.prioridad_regla for rule in rules})
        == len({rule.motivo for rule in rules})
        == 37
    )
    assert {rule.accion_codigo for rule in rules} == {code for code, *_ in ACTIONS}
    assert {
        parse_condition(key)[0]
        for rule in rules
        for key in json.loads(rule.condiciones_json)
    } <= set(RULE_FIELDS)
