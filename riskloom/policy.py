"""Fraud policy configuration: rules, rule weights and decision thresholds.

A policy is plain data, so a risk team can define a custom one in a JSON file and backtest it.
"""

import json
from dataclasses import dataclass

APPROVE, REVIEW, BLOCK = DECISIONS = ("APPROVE", "REVIEW", "BLOCK")
FLAGGED_DECISIONS = (REVIEW, BLOCK)

LIVE_MODEL_VERSION = "1.0.0"
CANDIDATE_MODEL_VERSION = "1.1.0"


@dataclass(frozen=True)
class Rule:
    """A single fraud detection rule.

    ``condition`` is a Spark SQL predicate over a request and its signals (see
    ``operators.signals``). ``points`` is the rule's weight in hundredths of a score, which keeps
    sums exact. A triggered ``terminal`` rule determines the score and suppresses all other rules.
    """

    name: str
    condition: str
    points: int
    terminal: bool = False

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"rule name {self.name!r} may hold only letters, digits and '_'"
            )
        if not isinstance(self.points, int) or not 0 <= self.points <= 100:
            raise ValueError(f"rule {self.name} must be worth a whole 0 to 100 points")


# The standard rules in reporting order, with their countries, merchant categories and limits.
SANCTIONED_DESTINATION = (
    "upper(country_destination) IN ('IR', 'KP', 'SY', 'CU', 'MM', 'BY')"
)
VELOCITY_LIMIT = 10
IMPOSSIBLE_TRAVEL = "distance_km > 800 AND minutes_since_last < 120"
STANDARD_RULES = (
    Rule("P0_SANCTIONED_COUNTRY", SANCTIONED_DESTINATION, 100, terminal=True),
    Rule("P0_AMOUNT_LIMIT", "amount > 50000", 97, terminal=True),
    Rule("P1_HIGH_VELOCITY", f"velocity > {VELOCITY_LIMIT}", 40),
    Rule("P1_IMPOSSIBLE_TRAVEL", IMPOSSIBLE_TRAVEL, 50),
    Rule("P2_NEW_MERCHANT_HIGH_AMOUNT", "new_merchant_flag AND amount > 2000", 25),
    Rule(
        "P2_HIGH_RISK_MCC",
        "merchant_mcc IN ('7995', '5933', '5912') AND amount > 500",
        20,
    ),
    Rule("P2_NIGHT_TRANSACTION", "hour BETWEEN 1 AND 5 AND amount > 500", 15),
    Rule(
        "P3_ROUND_AMOUNT", "amount IN (500, 1000, 2000, 5000, 10000, 20000, 50000)", 5
    ),
)


@dataclass(frozen=True)
class Policy:
    """Rules and thresholds for combining the rule score and model probability into a decision.

    A rule score of ``rules_decide_from`` or more is final. Below it, the score is the probability
    plus ``rule_weight`` times the rule score.
    """

    rules: tuple[Rule, ...] = STANDARD_RULES
    rules_decide_from: float = 0.95
    rule_weight: float = 0.4
    review_from: float = 0.35
    block_from: float = 0.70
    critical_from: float = 0.90

    def __post_init__(self) -> None:
        if not self.rules or len({rule.name.lower() for rule in self.rules}) < len(
            self.rules
        ):
            raise ValueError("a policy needs at least one rule, and no rule name twice")
        if not self.review_from <= self.block_from <= self.critical_from:
            raise ValueError(
                "review_from, block_from and critical_from must not decrease"
            )
        if self.rules_decide_from <= 0:
            raise ValueError("rules_decide_from must be positive")

    @classmethod
    def from_json(cls, text: str) -> "Policy":
        """Parse a policy from a JSON object, using defaults for missing fields."""
        settings = json.loads(text)
        if "rules" in settings:
            settings["rules"] = tuple(Rule(**rule) for rule in settings["rules"])
        return cls(**settings)


STANDARD_POLICY = Policy()

# Adds rules for two fraud patterns the standard rules miss. For backtesting only; never served.
CANDIDATE_POLICY = Policy(
    rules=(
        *STANDARD_RULES,
        Rule(
            "P2_FRESH_DEVICE_NEW_MERCHANT",
            "device_age_days < 1 AND new_merchant_flag",
            30,
        ),
        Rule(
            "P2_STRUCTURING",
            "merchant_mcc = '6012' AND amount BETWEEN 2500 AND 3500",
            40,
        ),
    )
)
