"""Find the top plant, line, product, shift and month combinations that explain excess defects."""

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    greatest,
    grouping_id,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from starmart.functions.business import has_plausible_counts
from starmart.functions.dates import month_start
from starmart.operators.joins import lookup_join
from starmart.runtime import literal_rows, spool, spool_and_observe, union_all

_ATTRIBUTES = {
    "plant": "string",
    "line_id": "bigint",
    "category": "string",
    "product_id": "bigint",
    "shift_name": "string",
    "run_month": "date",
}
# A line determines its plant and a product its category, so grouping by both levels is redundant.
_PLACES = ("plant", "line_id")
_GOODS = ("category", "product_id")
_SUM_COLUMNS = ("run_count", "units_produced", "defect_units", "expected")
_METRICS_SCHEMA = (
    "run_count bigint, units_produced bigint, defect_units bigint, expected_defects double, "
    "excess_defects double, relative_risk double, evidence double"
)
# Findings with a log-likelihood ratio below this threshold are indistinguishable from noise.
_MIN_EVIDENCE = 10.0
_EVIDENCE_DIGITS = 3
_INITIAL_SEARCH_LOCATIONS = 32


def excess_defect_causes(
    runs: DataFrame, lines: DataFrame, products: DataFrame, causes: int = 5
) -> DataFrame:
    """Return up to ``causes`` findings ranked by evidence. A null attribute matches any value.

    All units start with the same expected defect rate. Each iteration ranks attribute combinations
    of every depth by the Poisson log-likelihood ratio of observed to expected defects, selects the
    best, and adjusts the expected counts for it. Later findings therefore explain only the residual
    excess, so a defective product is not reported again for each of its lines.
    """
    measures = ("run_count", "units_produced", "defect_units")
    cell_totals = (
        runs.filter(has_plausible_counts())
        .withColumns({"run_month": month_start("run_date"), "run_count": lit(1)})
        .groupBy("line_id", "product_id", "shift_name", "run_month")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    with_plant = lookup_join(cell_totals, lines.select("line_id", "plant"), "line_id")
    cells, totals = spool_and_observe(
        lookup_join(
            with_plant, products.select("product_id", "category"), "product_id"
        ),
        units=F.sum("units_produced"),
        defects=F.sum("defect_units"),
    )
    findings = []
    expected = col("units_produced") * (
        (totals["defects"] or 0) / (totals["units"] or 1)
    )
    for rank_no in range(1, causes + 1):
        best = _find_strongest_cause(
            cells.withColumn("expected", expected), totals["defects"] or 0
        )
        if best is None:
            break
        relative_risk = best.defect_units / best.expected
        metrics = (
            best.expected,
            best.defect_units - best.expected,
            relative_risk,
            best.evidence,
        )
        findings.append(
            (rank_no, *(best[name] for name in (*_ATTRIBUTES, *measures)), *metrics)
        )
        is_match = reduce(
            and_, (col(n) == best[n] for n in _ATTRIBUTES if best[n] is not None)
        )
        complement_risk = (totals["defects"] - best.defect_units) / (
            totals["defects"] - best.expected
        )
        expected *= when(is_match, relative_risk).otherwise(complement_risk)
    attributes_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _ATTRIBUTES.items()
    )
    return literal_rows(
        runs.sparkSession, findings, f"rank_no int, {attributes_ddl}, {_METRICS_SCHEMA}"
    )


def _find_strongest_cause(cells: DataFrame, total_defects: int) -> Row | None:
    """Return the non-null combination with the strongest evidence, or None if below the threshold.

    Nearly all combinations include a location (plant or line), so the search is pruned by location.
    Combinations without one and the locations with the highest upper bounds are searched first,
    followed by any other location whose upper bound reaches the best score so far.
    """
    across_locations = cells.groupBy(
        *(name for name in _ATTRIBUTES if name not in _PLACES)
    )
    global_totals = _aggregate_combinations(
        across_locations.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )

    def search(locations: DataFrame) -> Row | None:
        location_totals = [
            _aggregate_combinations(cells.join(locations, name, "left_semi"), name)
            for name in _PLACES
        ]
        return _select_best_combination(
            union_all([global_totals, *location_totals]), total_defects
        )

    upper_bounds = spool(_evidence_upper_bounds(cells, total_defects))
    best = search(
        upper_bounds.orderBy(desc("ceiling"), *_PLACES).limit(_INITIAL_SEARCH_LOCATIONS)
    )
    threshold = (best.evidence if best else _MIN_EVIDENCE) - 2 * 10**-_EVIDENCE_DIGITS
    candidates = upper_bounds.filter(col("ceiling") >= threshold)
    return (
        search(spool(candidates))
        if candidates.count() > _INITIAL_SEARCH_LOCATIONS
        else best
    )


def _evidence_upper_bounds(cells: DataFrame, total_defects: int) -> DataFrame:
    """Compute an upper bound (``ceiling``) on the evidence of any cell subset per plant and line.

    A subset's Poisson deviance is at most the sum over its cells with excess defects. The deviance
    of its complement is at most the squared excess divided by the complement's expected defects.
    """
    observed = col("defect_units")
    expected = col("expected")
    excess = greatest(observed - expected, lit(0.0))
    deviance = when(
        observed > expected, _deviance_term(observed, expected) - excess
    ).otherwise(0.0)
    line_totals = cells.groupBy(*_PLACES).agg(
        F.sum(deviance).alias("deviance"),
        F.sum(excess).alias("excess"),
        F.sum(expected).alias("expected"),
    )
    complement_expected = total_defects - F.sum(expected)
    complement_bound = when(
        complement_expected > 0, F.sum("excess") ** 2 / complement_expected
    ).otherwise(float("inf"))
    return (
        line_totals.groupingSets([[name] for name in _PLACES], *_PLACES)
        .agg((F.sum("deviance") + complement_bound).alias("ceiling"))
        .dropna(how="all", subset=_PLACES)
    )


def _aggregate_combinations(cells: DataFrame, *location_cols: str) -> DataFrame:
    """Sum the measures for each non-null attribute combination at the given location level."""
    choices = product((None, *_GOODS), (None, "shift_name"), (None, "run_month"))
    grouping_sets = [
        [*location_cols, *filter(None, names)]
        for names in choices
        if location_cols or any(names)
    ]
    attributes = [
        *location_cols,
        *(name for name in _ATTRIBUTES if name not in _PLACES),
    ]
    non_null_count = sum(col(name).isNotNull().cast("int") for name in attributes)
    return (
        cells.groupingSets(grouping_sets, *attributes)
        .agg(
            (len(attributes) - bit_count(grouping_id())).alias("grouped"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        .filter(non_null_count == col("grouped"))
    )


def _select_best_combination(combinations: DataFrame, total_defects: int) -> Row | None:
    observed = col("defect_units")
    expected = col("expected")
    evidence = _deviance_term(observed, expected) + _deviance_term(
        total_defects - observed, total_defects - expected
    )
    return (
        combinations.withColumn("evidence", evidence)
        .filter((observed > expected) & (evidence >= _MIN_EVIDENCE))
        .orderBy(F.round("evidence", _EVIDENCE_DIGITS).desc(), "grouped", *_ATTRIBUTES)
        .first()
    )


def _deviance_term(observed: Column, expected: Column) -> Column:
    return zeroifnull(observed * log(try_divide(observed, expected)))
