"""Six estimators of a training programme's treatment effect on earnings, using observational data.

The effect is always ``re78`` with training minus ``re78`` without. Matching is with replacement, and
ties are broken by the smallest ``unit_id``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    nanvl,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from statloom.functions.numeric import all_finite, is_finite
from statloom.models.examples import Examples
from statloom.models.linear import fit_least_squares, fit_logistic
from statloom.operators.nearest import (
    match_on_equality,
    match_nearest_euclidean,
    match_nearest_1d,
)
from statloom.operators.ranking import head
from statloom.operators.scaling import to_double_array
from statloom.reporting import materialize_and_log_metrics
from statloom.scratch import materialize
from statloom.session import run_concurrently
from statloom.sources.delimited import read_delimited
from statloom.sources.tables import read_table, small_table

STUDY_SCHEMA = """
    unit_id bigint, treat int, age int, educ int, black int, hispan int, married int, nodegree int,
    re74 double, re75 double, re78 double
"""
COMMON_CAUSES = ["age", "educ", "black", "hispan", "married", "nodegree"]
EARLIER_EARNINGS = ["re74", "re75"]
COVARIATES = COMMON_CAUSES + EARLIER_EARNINGS
MAX_DISTANCE = 1000.0
MAX_PROPENSITY_GAP = 0.01
PREVIEW_ROWS = 5


def filter_complete_units(study: DataFrame) -> DataFrame:
    """Filter to complete cases: treated and control units whose covariates and outcome are all finite."""
    return study.filter(col("treat").isin(0, 1) & all_finite(*COVARIATES, "re78"))


def with_propensity(units: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Add each unit's propensity score (probability of treatment), or null if only one group is present."""
    units = units.withColumn("features", to_double_array(covariates))
    with Examples(
        units.select("unit_id", "features", col("treat").alias("label")), "unit_id"
    ) as examples:
        model = fit_logistic(examples)
    return units.withColumn(
        "propensity", model.probability() if model else lit(None).cast("double")
    )


def exact_matches(study: DataFrame) -> DataFrame:
    """Match each control to a treated unit with identical covariates, using null-safe equality."""
    units = study.filter(is_finite("re78")).withColumns(
        {name: nanvl(name, lit(None)) for name in EARLIER_EARNINGS}
    )
    matched = match_on_equality(
        units.filter("treat = 0"),
        _with_match_struct(units.filter("treat = 1")),
        COVARIATES,
    )
    return matched.select(
        col("unit_id").alias("control_id"),
        col("match.unit_id").alias("treated_id"),
        _treatment_effect(),
    )


def nearest_matches(study: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Match each control to the nearest treated unit within ``max_distance``, using unscaled covariates."""
    units = filter_complete_units(study)
    matched = match_nearest_euclidean(
        units.filter("treat = 0"),
        _with_match_struct(units.filter("treat = 1")),
        COVARIATES,
        max_distance,
    )
    return matched.select(
        col("unit_id").alias("control_id"),
        col("match.unit_id").alias("treated_id"),
        "distance",
        _treatment_effect(),
    )


def propensity_matches(
    study: DataFrame, max_gap: float = MAX_PROPENSITY_GAP
) -> DataFrame:
    """Match each control to the treated unit with the nearest propensity score, within a caliper of ``max_gap``.

    Treated units are also returned, with no match.
    """
    units = with_propensity(filter_complete_units(study), COVARIATES)
    return _match_propensities(units, units.filter("treat = 1"), max_gap)


def two_way_matches(study: DataFrame) -> DataFrame:
    """Match every unit to the nearest in the opposite group by propensity score, fitted on the confounders."""
    units = with_propensity(filter_complete_units(study), COMMON_CAUSES)
    return _match_propensities(units, units, float("inf"))


def two_regressions(study: DataFrame) -> DataFrame:
    """Estimate mean effects, predicting each unit's counterfactual with a regression fitted to the opposite group."""
    units = filter_complete_units(study)
    is_treated = col("treat") == 1
    effect = lit(None).cast("double")
    if units.select("treat").distinct().count() == 2:
        fit_jobs = [
            partial(fit_least_squares, units.filter(condition), COVARIATES, "re78")
            for condition in (is_treated, ~is_treated)
        ]
        treated_model, control_model = run_concurrently(study.sparkSession, fit_jobs)
        effect = when(is_treated, col("re78") - control_model.score()).otherwise(
            treated_model.score() - col("re78")
        )
    effects = units.withColumn("features", to_double_array(COVARIATES)).select(
        "treat", effect.alias("effect")
    )
    return effects.agg(
        count_if(is_treated).alias("n_treated"),
        count_if(~is_treated).alias("n_control"),
        avg(when(is_treated, col("effect"))).alias("effect_treated"),
        avg(when(~is_treated, col("effect"))).alias("effect_control"),
        avg("effect").alias("ate"),
    )


def adjusted_regression(study: DataFrame) -> DataFrame:
    """Regress the outcome on treatment and the confounders; the 'treat' coefficient is the estimated effect."""
    units = filter_complete_units(study)
    predictors = ["treat", *COMMON_CAUSES]
    n_units = units.count()
    null_terms = [(name, None) for name in ("intercept", *predictors)]
    terms = (
        fit_least_squares(units, predictors, "re78").terms(predictors)
        if n_units
        else null_terms
    )
    schema = "term string, coefficient double, n_units long"
    return small_table(study.sparkSession, [(*term, n_units) for term in terms], schema)


def covariate_balance(units: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each covariate's standardized mean difference between the groups, before and after matching.

    Differences are scaled by the pooled standard deviation. ``matches`` pairs a ``control_id`` with a
    ``treated_id``; after matching, each unit is weighted by the number of matches it appears in.
    """
    matched_ids = matches.dropna(subset=["treated_id"]).select(
        explode(array("control_id", "treated_id")).alias("unit_id")
    )
    unpivoted = units.join(
        matched_ids.groupBy("unit_id").count(), "unit_id", "left"
    ).unpivot(["treat", "count"], COVARIATES, "covariate", "x")
    treated, control = (when(col("treat") == group, col("x")) for group in (1, 0))
    pooled_std = sqrt((var_samp(treated) + var_samp(control)) / 2)
    matched_mean_diff = (
        F.sum(treated * col("count")) - F.sum(control * col("count"))
    ) / (F.sum("count") / 2)
    return unpivoted.groupBy("covariate").agg(
        try_divide(avg(treated) - avg(control), pooled_std).alias("gap_before"),
        try_divide(matched_mean_diff, pooled_std).alias("gap_after"),
    )


def compare_methods(study: DataFrame) -> DataFrame:
    """Run all six estimators and return each one's average treatment effect and eligible and used unit counts."""
    # Each method maps to its estimator, a row filter, and the SQL expressions for n_base, n_used and ate.
    match_exprs = ["count(*)", "count(effect)", "avg(effect)"]
    group_exprs = [
        "n_treated + n_control",
        "if(ate IS NULL, 0, n_treated + n_control)",
        "ate",
    ]
    methods = {
        "match_exact": (exact_matches, "true", match_exprs),
        "match_nearest": (nearest_matches, "true", match_exprs),
        "match_propensity": (propensity_matches, "treat = 0", match_exprs),
        "match_propensity_two_way": (two_way_matches, "true", match_exprs),
        "effect_two_regressions": (two_regressions, "true", group_exprs),
        "effect_adjusted_regression": (
            adjusted_regression,
            "term = 'treat'",
            ["n_units", "n_units", "coefficient"],
        ),
    }

    def summarize(method: str) -> tuple:
        estimator, row_filter, summary_exprs = methods[method]
        n_base, n_used, ate = (
            estimator(study).filter(row_filter).selectExpr(*summary_exprs).first()
        )
        return method, n_base, n_used, 100 * n_used / n_base if n_base else None, ate

    rows = run_concurrently(
        study.sparkSession, [partial(summarize, method) for method in methods]
    )
    return small_table(
        study.sparkSession,
        rows,
        "method string, n_base long, n_used long, used_pct double, ate double",
    )


def run_study(spark: SparkSession, study_path: str) -> DataFrame:
    """Estimate the treatment effect with all six methods from CSV files with a header and an id column."""
    return compare_methods(materialize(read_delimited(spark, study_path, STUDY_SCHEMA)))


def trainee_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all units except the last five, numbered in id order, with the first five flagged."""
    numbered = head(
        _read_study(spark, data_dir).select("unit_id", "treat", "re78"),
        ["unit_id"],
        -PREVIEW_ROWS,
    )
    return numbered.select(
        "unit_id",
        "row_no",
        (col("row_no") < PREVIEW_ROWS).alias("in_head"),
        "treat",
        "re78",
    )


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unit's propensity score from all covariates."""
    return with_propensity(
        filter_complete_units(_read_study(spark, data_dir)), COVARIATES
    ).select("unit_id", "treat", "propensity")


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match controls to treated units with identical covariates, and log the mean effect."""
    return _report_matches(
        exact_matches(_read_study(spark, data_dir)), "exact matching", count("*")
    )


def match_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match controls to the nearest treated unit within a Euclidean distance of 1000, and log the mean effect."""
    return _report_matches(
        nearest_matches(_read_study(spark, data_dir)),
        "nearest-neighbour matching",
        count("*"),
    )


def match_nearest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariate balance before and after nearest-neighbour matching."""
    study = _read_study(spark, data_dir)
    return covariate_balance(filter_complete_units(study), nearest_matches(study))


def match_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match controls by propensity score with a caliper of 0.01, and log the mean effect."""
    n_controls = count_if(col("treat") == 0)
    return _report_matches(
        propensity_matches(_read_study(spark, data_dir)),
        "propensity matching",
        n_controls,
    )


def match_propensity_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every unit to the opposite group by propensity score, and log the mean effect."""
    return _report_matches(
        two_way_matches(_read_study(spark, data_dir)),
        "two-way propensity matching",
        count("*"),
    )


def effect_two_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average treatment effect with one regression per group."""
    return two_regressions(_read_study(spark, data_dir))


def effect_adjusted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect as the treatment coefficient, adjusted for the six confounders."""
    return adjusted_regression(_read_study(spark, data_dir))


def _read_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_training")


def _with_match_struct(units: DataFrame) -> DataFrame:
    return units.withColumn("match", struct("unit_id", "re78"))


def _treatment_effect() -> Column:
    outcome = col("re78")
    matched_outcome = col("match.re78")
    return (
        when(col("treat") == 1, outcome - matched_outcome)
        .otherwise(matched_outcome - outcome)
        .alias("effect")
    )


def _match_propensities(
    units: DataFrame, candidates: DataFrame, max_gap: float
) -> DataFrame:
    query_units = units.withColumn("partner_group", 1 - col("treat"))
    candidates = _with_match_struct(candidates).withColumn(
        "partner_group", col("treat")
    )
    matched = match_nearest_1d(
        query_units, candidates, "propensity", "partner_group", max_gap
    )
    return matched.select(
        "unit_id",
        "treat",
        "propensity",
        col("match.unit_id").alias("matched_id"),
        _treatment_effect(),
    )


def _report_matches(matches: DataFrame, title: str, n_eligible: Column) -> DataFrame:
    n_matched = count("effect")
    return materialize_and_log_metrics(
        matches,
        title,
        matched=n_matched,
        percent=try_divide(100 * n_matched, n_eligible),
        effect=avg("effect"),
    )
