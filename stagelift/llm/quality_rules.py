"""Quality filtering by weak supervision: heuristic rules are weighted without labelled data.

Each rule votes for a document, against it, or abstains. Expectation-maximisation over the votes of
the whole corpus estimates how each rule behaves on good and on bad documents (Dawid and Skene,
1979). A document is then classified by its posterior probability of being good, so one negative
vote from a noisy rule does not outweigh positive votes from reliable ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, lit, when

from stagelift.llm.columns import sanitize_utf8, with_struct_fields
from stagelift.llm.fitting import logistic, sigmoid
from stagelift.llm.tasks import create_text_udf
from stagelift.llm.text_statistics import STATISTICS_SCHEMA, text_statistics

AGAINST, ABSTAIN, FOR = range(3)

# Only one count per vote pattern is collected, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 13

# Pseudo-counts per class and vote. The prior assumes that a rule is reasonably accurate.
_PRIOR_VOTES = np.array([[1.0, 0.5, 0.5], [0.1, 0.5, 1.4]])


@dataclass(frozen=True)
class Rule:
    """Labelling rule with two SQL predicates. Abstains if neither holds, and rejects if both do."""

    name: str
    objects_if: str
    approves_if: str = "false"

    def vote(self) -> Column:
        negative_vote = when(expr(self.objects_if), AGAINST)
        return negative_vote.when(expr(self.approves_if), FOR).otherwise(ABSTAIN)


PROSE_RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    Rule("capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule("exclamations", "n_exclamations > 0.2 * n_words"),
    Rule("digits", "n_digits > 0.25 * word_chars"),
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule(
        "punctuation",
        "n_words >= 50 AND n_stops < 0.005 * n_words",
        "n_stops > 0.03 * n_words",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "echoed_words",
        "n_echoed_words > 0.15 * n_words",
        "n_echoed_words < 0.05 * n_words",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "vocabulary",
        "n_words = 0 OR n_words >= 20 AND n_distinct_words < 2 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """Class prior and likelihoods ``chances[class, rule, vote]``, where 0 is bad and 1 is good."""

    rules: Sequence[Rule]
    good_share: float
    chances: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        bad = (1 - self.good_share) * self.chances[0]
        good = self.good_share * self.chances[1]
        correct = bad[:, AGAINST] + good[:, FOR]
        wrong = bad[:, FOR] + good[:, AGAINST]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + wrong)).tolist(),
            )
        )

    @property
    def prior_logit(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.chances[1] / self.chances[0])

    def probability(self) -> Column:
        """Return the posterior probability that a row is good."""
        terms = (
            lit(weights)[rule.vote()]
            for rule, weights in zip(self.rules, self.evidence.tolist())
        )
        return logistic(sum(terms, lit(self.prior_logit)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns of ``text_statistics.STATISTICS``. All are 0 for a null or empty text."""
    stats_udf = create_text_udf(docs.sparkSession, text_statistics, STATISTICS_SCHEMA)
    return with_struct_fields(docs, stats_udf(sanitize_utf8()))


def fit_vote_model(
    stats_df: DataFrame, rules: Sequence[Rule] = PROSE_RULES, max_iter: int = 200
) -> VoteModel:
    """Estimate the reliability of ``rules`` from their votes on all rows of ``stats_df``.

    Rows with no negative votes are assumed to be good. This makes the classes identifiable and
    keeps a clean corpus from being split in two. Returns the prior for empty input.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    vote_pattern = sum(rule.vote() * 3**i for i, rule in enumerate(rules))
    histogram = (
        stats_df.groupBy(vote_pattern.alias("ballot"))
        .count()
        .toArrow()
        .sort_by("ballot")
    )
    votes = histogram["ballot"].to_numpy()[:, None] // 3 ** np.arange(len(rules)) % 3
    counts = histogram["count"].to_numpy()

    n_against = (votes == AGAINST).sum(axis=1)
    p_good = 0.5**n_against
    for _ in range(max_iter):
        model = _run_m_step(rules, votes, counts * p_good, counts * (1 - p_good))
        logits = model.prior_logit + model.evidence[np.arange(len(rules)), votes].sum(
            axis=1
        )
        prev_p_good = p_good
        p_good = np.where(n_against > 0, sigmoid(logits), 1.0)
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
            break
    return model


def classify_by_votes(
    stats_df: DataFrame, model: VoteModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_probability``, ``objections`` (names of failed rules) and ``accepted``.

    The ``threshold`` is inclusive. A predicate that evaluates to null casts no vote.
    """
    failed_rules = (when(rule.vote() == AGAINST, rule.name) for rule in model.rules)
    scored = stats_df.withColumns(
        {
            "quality_probability": model.probability(),
            "objections": array_compact(array(*failed_rules)),
        }
    )
    return scored.withColumn("accepted", F.col("quality_probability") >= threshold)


def _run_m_step(
    rules: Sequence[Rule], votes: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
) -> VoteModel:
    """Run the EM maximisation step on the expected good and bad counts per vote pattern."""
    counts = np.array(
        [[np.bincount(col, n, 3) for col in votes.T] for n in (n_bad, n_good)]
    )
    counts = counts + _PRIOR_VOTES[:, None, :]
    good_prior = (n_good.sum() + 1) / (n_good.sum() + n_bad.sum() + 2)
    return VoteModel(
        rules, float(good_prior), counts / counts.sum(axis=2, keepdims=True)
    )
