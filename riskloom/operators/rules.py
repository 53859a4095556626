"""Evaluation of a policy's rules over requests enriched with signals."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from riskloom.functions.evaluation import prevent_recomputation
from riskloom.policy import STANDARD_POLICY, STANDARD_RULES, Policy, Rule


def with_rule_flags(
    signals: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Add one boolean column per rule, named after the rule. Null conditions count as false."""
    flags = (f"coalesce({rule.condition}, false) AS `{rule.name}`" for rule in rules)
    return signals.selectExpr("*", *flags)


def _first_terminal_outcome(
    rules: Sequence[Rule], outcome_sql: Callable[[Rule], str], default_sql: str
) -> Column:
    """Return ``outcome_sql`` for the first matching terminal rule, or else ``default_sql``."""
    terminal_exprs = (
        f"if(`{rule.name}`, {outcome_sql(rule)}, NULL)"
        for rule in rules
        if rule.terminal
    )
    return expr(f"coalesce({', '.join((*terminal_exprs, default_sql))})")


def rule_score(rules: Sequence[Rule]) -> Column:
    """Compute the rule score, from 0 to 1, using the columns added by ``with_rule_flags``."""
    point_exprs = [
        f"if(`{rule.name}`, {rule.points}, 0)" for rule in rules if not rule.terminal
    ]
    total_sql = f"least({' + '.join(point_exprs) or 0}, 100)"
    return (
        _first_terminal_outcome(rules, lambda rule: str(rule.points), total_sql) / 100
    )


def _build_rules_triggered(rules: Sequence[Rule]) -> Column:
    name_exprs = [
        f"if(`{rule.name}`, '{rule.name}', '')" for rule in rules if not rule.terminal
    ]
    triggered_sql = f"array_remove(array({', '.join(name_exprs)})::array<string>, '')"
    return _first_terminal_outcome(
        rules, lambda rule: f"array('{rule.name}')", triggered_sql
    )


def with_rule_results(
    signals: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Add the rule flags, ``rule_score``, ``rules_triggered`` in rule order, and ``terminal``."""
    return with_rule_flags(signals, rules).withColumns(
        {
            "rule_score": rule_score(rules),
            "rules_triggered": _build_rules_triggered(rules),
            "terminal": _first_terminal_outcome(rules, lambda _: "true", "false"),
        }
    )


def filter_decided_by_rules(
    signals: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the requests whose rule score is final without the model, with their rule results."""
    evaluated = prevent_recomputation(
        with_rule_results(signals, policy.rules), "rule_score"
    )
    return evaluated.filter(col("rule_score") >= policy.rules_decide_from)
