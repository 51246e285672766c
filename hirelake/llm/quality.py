"""Score document quality from text and site-level priors, using hierarchical empirical Bayes.

A text classifier provides each document's evidence of a defect. The prior is the posterior defect
rate of the document's path, shrunk toward the host rate, which is in turn shrunk toward the corpus
rate. Shrinkage strength is also estimated from the corpus: the more sites differ beyond sampling
noise, the fewer documents a site needs to outweigh its parent level.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from hirelake.functions.common import all_of
from hirelake.llm.grouping import (
    salted_join,
    checkpoint_rows,
    uniform,
    with_group_totals,
)
from hirelake.llm.near_duplicates import near_duplicate_components
from hirelake.llm.text_classifier import TextClassifier, fit_classifier, log_odds
from hirelake.operators.joins import prefilter_by_keys
from hirelake.sources.scratch import release

# Maps each defect to the label column and value that indicate it.
DEFECTS = {"junk": ("quality", 0), "toxic": ("toxic", 1)}
MAX_EXAMPLES = 20_000
# Prior strength is a pseudo-count of documents: at least 1, and this cap if sites do not differ.
MAX_PRIOR_STRENGTH = 1e9


def score_documents(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = MAX_EXAMPLES,
    max_risk: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `host`, `path`, defect probabilities and `keep` flag.

    For both `junk` and `toxic`, the result has the site's `<defect>_prior` and the document's
    posterior `<defect>_risk`. A document is kept if no risk exceeds `max_risk`. `labels` provides
    `doc_id`, `quality` and `toxic` (0 or 1) for a subset of documents. The text classifiers are
    trained on at most `max_examples` of them, sampled after removing exact and near duplicates
    with the same label. Site rates use all documents and labels.

    Null text is scored as empty, and a null host or path is treated as a regular site. Null labels
    are ignored, and conflicting labels resolve to defective. With no labels, everything is kept.
    Every row is scored, including duplicates and rows with a null id. Other columns are ignored.
    Texts are never truncated, and empty input produces an empty result.
    """
    defect_flags = [
        bool_or(col(column) == value).alias(name)
        for name, (column, value) in DEFECTS.items()
    ]
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(*defect_flags)
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    doc_labels = checkpoint_rows(doc_labels)
    classifiers = _fit_classifiers(documents, doc_labels, max_examples)
    logits_col = log_odds("text", classifiers).alias("log_odds")
    scored = documents.select(
        "doc_id", host.alias("host"), path.alias("path"), logits_col
    )
    logits = {name: col("log_odds")[i] for i, name in enumerate(DEFECTS)}
    outcomes = {
        name: coalesce(col(name).cast("double"), _logistic(logits[name]))
        for name in DEFECTS
    }
    observations = checkpoint_rows(
        scored.join(doc_labels, "doc_id", "left").withColumns(outcomes)
    )
    release(doc_labels)

    with_priors, global_rates = with_site_priors(observations, list(DEFECTS))
    risks = {
        f"{name}_risk": _logistic(
            logits[name]
            + _logit(col(f"{name}_prior"))
            - _logit(lit(global_rates[name]))
        )
        for name in DEFECTS
    }
    keep = all_of(col(risk) <= max_risk for risk in risks).alias("keep")
    score_cols = [
        f"{name}_{metric}" for name in DEFECTS for metric in ("prior", "risk")
    ]
    return with_priors.withColumns(risks).select(
        "doc_id", "host", "path", *score_cols, keep
    )


def drop_rejected(
    documents: DataFrame, labels: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Return the documents that `score_documents` flags as `keep`, unchanged.

    Rows with a null id are dropped. Rows with the same id are kept only if all of them pass.
    """
    scores = score_documents(documents, labels, host, path)
    accepted = (
        scores.groupBy("doc_id").agg(bool_and("keep").alias("keep")).filter("keep")
    )
    return documents.join(checkpoint_rows(accepted.select("doc_id")), "doc_id", "semi")


def with_site_priors(
    observations: DataFrame, outcomes: Sequence[str]
) -> tuple[DataFrame, Mapping[str, float]]:
    """Add `<outcome>_prior` for each outcome column in [0, 1], and also return the global rates.

    A row's prior is the leave-one-out posterior rate of its `path` within its `host`.
    """
    sums = [F.sum(name).alias(f"path_{name}") for name in outcomes]
    squares = [F.sum(col(name) ** 2).alias(f"squared_{name}") for name in outcomes]
    path_stats = observations.groupBy("host", "path").agg(
        count("*").alias("path_rows"), *sums, *squares
    )
    host_aggs = {f"host_{name}": F.sum(f"path_{name}") for name in ("rows", *outcomes)}
    site_stats = checkpoint_rows(
        with_group_totals(path_stats, ["host"], host_aggs, ["path"])
    )

    priors, global_rates = {}, {}
    for name in outcomes:
        global_rates[name], strengths = _estimate_hyperparameters(site_stats, name)
        rate = lit(global_rates[name])
        for level, strength in zip(("host", "path"), strengths):
            leave_one_out_sum = col(f"{level}_{name}") - col(name)
            rate = (leave_one_out_sum + strength * rate) / (
                col(f"{level}_rows") - 1 + strength
            )
        priors[f"{name}_prior"] = rate
    joined = salted_join(observations, site_stats, ["host", "path"], ["doc_id"])
    return (
        joined.withColumns(priors).select(*observations.columns, *priors),
        global_rates,
    )


def _fit_classifiers(
    documents: DataFrame, doc_labels: DataFrame, max_examples: int
) -> list[TextClassifier]:
    sample_key = uniform("doc_id")
    deduplicated = _deduplicate_labels(documents, doc_labels)
    candidates = deduplicated.filter(
        sample_key < 2 * max_examples / max(deduplicated.count(), 1)
    )
    sample = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    texts = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = checkpoint_rows(
        texts.withColumn("place", row_number).filter(col("place") == 1)
    )
    classifiers = [fit_classifier(examples, name) for name in DEFECTS]
    release(deduplicated, examples)
    return classifiers


def _deduplicate_labels(documents: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Keep each label value once per defect and group of exact or near duplicates.

    Duplicates are not independent samples: counting each one makes every word in their text look
    predictive. Near duplicates with different labels are both kept, because the difference between
    them may be the defect.
    """
    labelled = prefilter_by_keys(
        documents.select("doc_id", "text"), doc_labels, ["doc_id"]
    )
    # Texts with no words never match as near duplicates, so group them under a null key.
    group_key = when(col("n_shingles") > 0, col("component_id")).alias("group")
    representatives = (
        near_duplicate_components(labelled)
        .join(doc_labels, "doc_id")
        .groupBy(group_key, *DEFECTS)
        .agg(F.min("doc_id").alias("doc_id"))
    )

    def mask_duplicate_labels(name: str) -> Column:
        row_number = F.row_number().over(
            Window.partitionBy("group", name).orderBy("doc_id")
        )
        return when(row_number == 1, col(name)).alias(name)

    return checkpoint_rows(
        representatives.select("doc_id", *map(mask_duplicate_labels, DEFECTS))
    )


def _estimate_hyperparameters(
    site_stats: DataFrame, outcome: str
) -> tuple[float, tuple[float, float]]:
    """Estimate the global rate and the prior strengths at the host and path levels.

    A nested ANOVA splits the outcome variance into between-host, between-path (within a host) and
    within-path components. Each level's strength is its ratio of within- to between-group variance.
    """
    n_rows = col("path_rows").cast("double")
    total = col(f"path_{outcome}")
    path_fraction = n_rows / col("host_rows")
    sums = site_stats.agg(
        F.sum(n_rows).alias("rows"),
        F.sum(total).alias("total"),
        count("*").alias("paths"),
        F.round(F.sum(path_fraction)).alias("hosts"),
        F.sum(f"squared_{outcome}").alias("by_row"),
        F.sum(total * total / n_rows).alias("by_path"),
        F.sum(total * col(f"host_{outcome}") / col("host_rows")).alias("by_host"),
        F.sum(n_rows * path_fraction).alias("path_weight"),
        F.sum(n_rows * col("host_rows")).alias("host_weight"),
    ).first()
    if not sums.paths:
        return 0.5, (MAX_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH)

    def estimate_strength(
        group_sum_sq: float,
        parent_sum_sq: float,
        n_groups: int,
        n_parents: int,
        weight: float,
    ) -> float:
        if n_groups in (n_parents, sums.rows):
            return MAX_PRIOR_STRENGTH
        within_var = (sums.by_row - group_sum_sq) / (sums.rows - n_groups)
        between_var = (
            group_sum_sq - parent_sum_sq - (n_groups - n_parents) * within_var
        ) / (sums.rows - weight)
        ratio = within_var / between_var if between_var > 0 else MAX_PRIOR_STRENGTH
        return min(max(ratio, 1.0), MAX_PRIOR_STRENGTH)

    rate = sums.total / sums.rows
    return rate, (
        estimate_strength(
            sums.by_host, rate * sums.total, sums.hosts, 1, sums.host_weight / sums.rows
        ),
        estimate_strength(
            sums.by_path, sums.by_host, sums.paths, sums.hosts, sums.path_weight
        ),
    )


def _logistic(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _logit(rate: Column) -> Column:
    clipped = least(greatest(rate, lit(1e-6)), lit(1 - 1e-6))
    return log(clipped / (1 - clipped))
