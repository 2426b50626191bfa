"""Classify URLs with hand-written rules, and unmatched URLs by their similarity to the rule-labelled ones.

Two character-level Markov models are trained, one on the allowed URLs and one on the blocked.
Witten-Bell smoothing interpolates all context lengths, so each character is predicted from as long
a context as the data supports. A URL's score is its log-likelihood ratio per character, which is
calibrated into a block probability on held-out rule-labelled URLs.

The models are DataFrames joined to the URLs, so they never need pruning to fit on one machine.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName
from lexitally.llm.calibration import Calibration
from lexitally.operators.skew import join_lookup
from lexitally.sources.scratch import materialize, scratch_folder, scratch_scope

ALLOW, BLOCK = VERDICTS = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5


class UrlRule(NamedTuple):
    """A verdict for a lower-case host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    order: int = 5,
    block_above: float = 0.5,
) -> DataFrame:
    """Return ``(page_id, url, host, path, rule, log_ratio, block_chance, verdict)`` for each ``(page_id, url)``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lower-cased, and
    the path follows it up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    ``rule`` names the longest matching rule (the first listed on a tie), which determines the verdict.
    A page that matches no rule is blocked if its ``block_chance`` exceeds ``block_above``.

    Every row gets a result regardless of its id, and a null URL is scored as an empty one. URLs
    are normalized for the models (digits mapped to 0, ASCII lower-cased) and then deduplicated, so
    duplicates do not bias training. Unless both verdicts have examples, every probability is 0.5.

    Args:
        order: The maximum context length, in characters.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"a rule's verdict must be one of {VERDICTS}")
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        F.regexp_replace(_ascii_lower(url), r"\d", "0").alias("form"),
    ).withColumn("rule", _longest_matching_rule(rules))
    scored = join_lookup(
        parsed, _score_url_forms(parsed, order), "form", weight="n_pages"
    )
    predicted_verdict = F.when(F.col("block_chance") > block_above, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("rule.verdict", predicted_verdict).alias("verdict")
    result_cols = F.col("rule.name").alias("rule"), "log_ratio", "block_chance", verdict
    return scored.select("page_id", "url", "host", "path", *result_cols)


def log_likelihood_ratios(forms: DataFrame, order: int) -> DataFrame:
    """Return ``(form_id, log_ratio)``: each text's block-to-allow log-likelihood ratio per character.

    ``forms`` has the columns ``form_id``, ``form``, ``allow`` and ``block``. The last two are the
    form's training weights for each model. The end of a text is predicted like a character.
    """
    padded = F.concat(F.lit(_START * order), "form", F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    positions = forms.select("form_id", *VERDICTS, F.explode(ngrams).alias("gram"))
    verdict_counts = [F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    ngram_counts = materialize(
        positions.groupBy("gram").agg(
            F.count("*").alias("n_positions"), *verdict_counts
        )
    )

    suffixes = ngram_counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    )
    suffixes = suffixes.withColumn("ending", F.right("gram", "length"))
    model = suffixes.groupBy("ending").agg(
        F.count("*").alias("n_grams"), *verdict_counts
    )
    model = model.withColumns({verdict: _witten_bell(verdict) for verdict in VERDICTS})
    sorted_terms = F.sort_array(F.collect_list(F.struct("length", *VERDICTS))).alias(
        "steps"
    )
    suffix_terms = join_lookup(
        suffixes.drop(*VERDICTS), model, "ending", weight="n_grams"
    )
    ngram_terms = suffix_terms.groupBy("gram", "n_positions").agg(sorted_terms)

    def prob(verdict: str) -> Column:
        base_prob = F.lit(_UNSEEN_CHARACTER_PROBABILITY)
        return F.aggregate(
            f"steps.{verdict}",
            base_prob,
            lambda acc, term: term["own"] + term["escape"] * acc,
        )

    ratios = ngram_terms.select(
        "gram",
        "n_positions",
        (F.log(prob(BLOCK)) - F.log(prob(ALLOW))).alias("log_ratio"),
    )
    position_ratios = join_lookup(
        positions.drop(*VERDICTS), ratios, "gram", weight="n_positions"
    )
    return position_ratios.groupBy("form_id").agg(F.avg("log_ratio").alias("log_ratio"))


def _score_url_forms(pages: DataFrame, order: int) -> DataFrame:
    """Materialize ``(form, n_pages, log_ratio, block_chance)`` for each distinct normalized URL."""
    result_path = scratch_folder(pages.sparkSession, "url-scores")
    with scratch_scope(pages.sparkSession):
        flags = [
            F.max(F.col("rule.verdict").eqNullSafe(verdict)).cast("int").alias(verdict)
            for verdict in VERDICTS
        ]
        forms = pages.groupBy("form").agg(F.count("*").alias("n_pages"), *flags)
        forms = materialize(
            forms.withColumn("form_id", F.monotonically_increasing_id())
        )
        is_holdout = F.pmod(F.xxhash64("form"), F.lit(_CALIBRATION_FOLDS)) == 0
        training = forms.withColumns(
            {
                verdict: F.when(is_holdout, 0).otherwise(F.col(verdict))
                for verdict in VERDICTS
            }
        )
        if all(training.agg(*map(F.sum, VERDICTS)).first()):
            scored = materialize(
                forms.join(log_likelihood_ratios(training, order), "form_id")
            )
            holdout = scored.filter(is_holdout & (F.col(ALLOW) != F.col(BLOCK))).select(
                "log_ratio", BLOCK
            )
            calibration = Calibration.fit(
                holdout.toDF("score", "label"), anchors=(-1.0, 1.0)
            )
            scored = scored.withColumn(
                "block_chance", calibration.chance(F.col("log_ratio"))
            )
        else:
            scored = forms.withColumns(
                {"log_ratio": F.lit(0.0), "block_chance": F.lit(0.5)}
            )
        return materialize(
            scored.select("form", "n_pages", "log_ratio", "block_chance"), result_path
        )


def _witten_bell(verdict: str) -> Column:
    """Return the discounted probability (``own``) and backoff weight (``escape``) for a suffix's last character."""
    # A context has one row per character that follows it, so a window partition is no larger than the alphabet.
    context_window = Window.partitionBy(F.left("ending", F.length("ending") - 1))
    n_distinct_chars = F.count_if(F.col(verdict) > 0).over(context_window)
    total = F.sum(verdict).over(context_window) + n_distinct_chars
    prob = F.try_divide(verdict, total)
    backoff = F.try_divide(n_distinct_chars, total)
    return F.struct(
        F.coalesce(prob, F.lit(0.0)).alias("own"),
        F.coalesce(backoff, F.lit(1.0)).alias("escape"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
