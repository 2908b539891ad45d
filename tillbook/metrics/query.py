"""Compute requested metrics with one aggregation per fact table."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    trunc,
    zeroifnull,
)

from tillbook.metrics.definitions import (
    METRIC_TIME,
    TRANSACTIONS,
    Fact,
    Measure,
    UnknownName,
    find_dimension,
    find_metric,
)
from tillbook.models.books import Books
from tillbook.operators.joins import union_all

Filters = Sequence[tuple[str, Any]]


def query_metrics(
    books: Books,
    metrics: Sequence[str],
    group_by: Sequence[str] = (),
    *,
    where: Mapping[str, Any] | None = None,
    start: date | None = None,
    end: date | None = None,
    order_by: Sequence[str] = (),
    on_spine: bool = False,
) -> DataFrame:
    """Compute `metrics` for each combination of `group_by` dimensions present in any queried fact table.

    `where` maps a dimension to a value, a list of values, or a function from its Column to a condition.
    `start` and `end` are inclusive and filter each fact table on its own time column. `order_by` lists
    result columns; a leading "-" sorts in descending order.

    With `on_spine`, each group has a row for every `metric_time` period that overlaps `start` to `end`,
    and null sums and counts are replaced with 0 before derived metrics are computed.

    Fact tables are aggregated separately and then unioned, which preserves groups missing from one of
    them, groups null keys together and avoids join fan-out. Merchant attributes are joined after this
    aggregation so that a very large merchant does not skew the join.
    """
    measures = _resolve_measures(metrics)
    if not measures:
        raise UnknownName("Ask for at least one metric")
    facts = list(dict.fromkeys(measure.fact for measure in measures.values()))
    filters = list((where or {}).items())
    if start:
        filters.append((METRIC_TIME, lambda day: day >= start))
    if end:
        filters.append((METRIC_TIME, lambda day: day <= end))

    used_dimensions = {*group_by, *(name for name, _ in filters)}
    merchant_dimensions = {
        name
        for name in used_dimensions
        if find_dimension(name, facts[0]).entity == "merchant"
    }
    fact_keys = [name for name in group_by if name not in merchant_dimensions]
    if merchant_dimensions and "merchant" not in fact_keys:
        fact_keys.append("merchant")
    fact_filters = [
        (name, criterion)
        for name, criterion in filters
        if name not in merchant_dimensions
    ]

    # Stored entries are partitioned by transaction time, so they cannot be pruned by dispute time.
    sources = {
        fact: books.in_months_of(start, end) if fact is TRANSACTIONS else books
        for fact in facts
    }
    agg_df = union_all(
        [
            _aggregate_fact(sources[fact], fact, measures, fact_keys, fact_filters)
            for fact in facts
        ]
    )
    if merchant_dimensions:
        agg_df = _with_merchant(
            agg_df, books.dim_merchant, facts[0], merchant_dimensions, filters
        )
    totals = agg_df.groupBy(*group_by).agg(
        *(
            F.sum(name).cast(measure.dtype).alias(name)
            for name, measure in measures.items()
        )
    )
    if on_spine:
        totals = _fill_missing_periods(totals, group_by, list(measures), start, end)
    return _apply_order_by(
        totals.select(
            *group_by, *(_build_metric_column(name).alias(name) for name in metrics)
        ),
        order_by,
    )


def _resolve_measures(metrics: Iterable[str]) -> dict[str, Measure]:
    measures = {}
    for name in metrics:
        metric = find_metric(name)
        measures |= (
            {name: metric}
            if isinstance(metric, Measure)
            else _resolve_measures(metric.inputs)
        )
    return measures


def _build_metric_column(name: str) -> Column:
    metric = find_metric(name)
    return (
        col(name)
        if isinstance(metric, Measure)
        else metric.formula(*map(_build_metric_column, metric.inputs))
    )


def _aggregate_fact(
    books: Books,
    fact: Fact,
    measures: Mapping[str, Measure],
    keys: Sequence[str],
    filters: Filters,
) -> DataFrame:
    fact_measures = {
        name: measure for name, measure in measures.items() if measure.fact == fact
    }
    dimensions = {
        name: find_dimension(name, fact)
        for name in (*keys, *(name for name, _ in filters))
    }
    required_columns = {
        item.column
        for item in (*fact_measures.values(), *dimensions.values())
        if item.column
    }
    df = next(
        model
        for model in map(books.model, fact.models)
        if required_columns <= set(model.columns)
    )
    for name, criterion in filters:
        df = df.where(_build_filter_condition(dimensions[name].value(), criterion))
    group_columns = (dimensions[name].value().alias(name) for name in keys)
    return df.groupBy(*group_columns).agg(
        *(measure.total().alias(name) for name, measure in fact_measures.items())
    )


def _with_merchant(
    agg_df: DataFrame,
    merchants: DataFrame,
    fact: Fact,
    dimensions: Collection[str],
    filters: Filters,
) -> DataFrame:
    attributes = (
        find_dimension(name, fact).value().alias(name) for name in sorted(dimensions)
    )
    agg_df = agg_df.join(
        merchants.select(col("merchant_id").alias("merchant"), *attributes),
        "merchant",
        "left",
    )
    for name, criterion in filters:
        if name in dimensions:
            agg_df = agg_df.where(_build_filter_condition(col(name), criterion))
    return agg_df


def _fill_missing_periods(
    totals: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Zero-fill missing periods by collecting each group into a map, bounded by the date range, and exploding the spine."""
    time_dimensions = [name for name in group_by if name.startswith(METRIC_TIME)]
    if len(time_dimensions) != 1 or not (start and end and start <= end):
        raise ValueError(
            f"A request on the spine needs a start, an end and one grain of {METRIC_TIME}"
        )
    period = time_dimensions[0]
    grain = find_dimension(time_dimensions[0], TRANSACTIONS).grain
    days = sequence(lit(start), lit(end))
    spine = (
        days
        if grain == "day"
        else array_distinct(transform(days, lambda day: trunc(day, grain)))
    )
    by_period = map_from_entries(collect_list(struct(period, struct(*measures)))).alias(
        "by_period"
    )
    period_totals = col("by_period")[col(period)]
    dtypes = dict(totals.dtypes)
    return (
        totals.groupBy(*(name for name in group_by if name != period))
        .agg(by_period)
        .withColumn(period, explode(spine))
        .select(
            *group_by,
            *(
                zeroifnull(period_totals[name]).cast(dtypes[name]).alias(name)
                for name in measures
            ),
        )
    )


def _build_filter_condition(column: Column, criterion: Any) -> Column:
    if callable(criterion):
        return criterion(column)
    values = (
        list(criterion) if isinstance(criterion, (list, tuple, set)) else [criterion]
    )
    return (
        column.isin(values) | column.isNull() if None in values else column.isin(values)
    )


def _apply_order_by(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    if unknown := [
        name for name in order_by if name.removeprefix("-") not in df.columns
    ]:
        raise UnknownName(
            f"Cannot order by {', '.join(unknown)}: not part of the result"
        )
    sort_columns = [
        desc(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order_by
    ]
    return df.orderBy(*sort_columns) if sort_columns else df
