"""Signal statistics and distinct host counts per job.

A first pass over the key columns counts each job's readings. A typical job has few readings per host, so partial
aggregates would be several times larger than the input. Its raw readings are shuffled once and aggregated in one task.

A job that is too large for one task is aggregated in stages:

1. Readings are pre-aggregated map-side into time buckets (*cells*): about an hour of one host's readings, whole seconds
   apart. With the string attributes in the grouping key, every aggregation buffer is numeric, so Spark uses a
   code-generated hash aggregate. Time offsets within a cell are small integers, so their sums are exact.
2. Cells are merged per job and host *shard*, which spreads a cluster-wide job across many tasks.
3. Each job's shards, which are bounded in number, are merged in the same way.

Both paths compute moments relative to the group's latest reading, for numerical stability when readings are very close.
The expressions are Spark SQL, because building hundreds of them as ``Column`` objects takes thousands of JVM calls.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from jobaugur.functions.statistics import reading_time_micros
from jobaugur.functions.timestamps import micros_between
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.settings import Rules
from jobaugur.workspace import checkpoint

HOST_SHARDS = 256
MAX_UNSHARDED_READINGS = 250_000
MIN_READINGS_PER_TASK = 25_000
MAX_READINGS_PER_TASK = 500_000

_CELL_SECONDS = 1 << 12

# Pack the reading's offset in seconds into the top 12 bits of a long and its log-scaled value into the lower bits, with
# NaN sorting highest. Hosts emit duplicate readings, so timestamp ties go to the larger value.
_RECENCY_SORT_KEY = f"shiftleft(_second, 51) + bigint(least(greatest(sign({{v}}) * log1p(abs({{v}})), -750), 750) * {2**40})"

# Partial aggregates for one signal. ``lag`` is the mean time offset in seconds from ``last_at``; ``yy``, ``tt`` and
# ``ty`` are the centred sums of squares and cross products of value and time.
_READING_AGGS = {
    "n": "count({v})",
    "mean": "try_divide(sum({v}), count({v}))",
    "min": "min({v})",
    "max": "max({v})",
    "last_at": "_origin + max({t}) * 1000000",
    "last": f"max_by({{v}}, if({{v}} IS NULL, NULL, {_RECENCY_SORT_KEY}))",
    "lag": "try_divide(sum({t}), count({v})) - max({t})",
    "yy": "var_pop({v}) * count({v})",
    "tt": "try_divide(count({v}) * double(sum({t} * _second)) - pow(sum({t}), 2), count({v}))",
    "ty": "sum(_second * {v}) - try_divide(sum({t}), count({v})) * sum({v})",
}
_WHOLE_JOB_AGGS = {
    "n": "count({v})",
    "mean": "try_divide(sum({v}), count({v}))",
    "min": "min({v})",
    "max": "max({v})",
    "last": "max({s}latest.value)",
    "yy": "sum({s}dy * {s}dy) - try_divide(sum({s}dy) * sum({s}dy), count({v}))",
    "tt": "sum({s}dt * {s}dt) - try_divide(sum({s}dt) * sum({s}dt), count({v}))",
    "ty": "sum({s}dt * {s}dy) - try_divide(sum({s}dt) * sum({s}dy), count({v}))",
}
_MERGE_AGGS = {
    "n": "sum({s}n)",
    "mean": "try_divide(sum({s}n * {s}mean), sum({s}n))",
    "min": "min({s}min)",
    "max": "max({s}max)",
    "last_at": "max({s}last_at)",
    "last": "max({s}latest.value)",
    "lag": "try_divide(sum({s}n * {dt}), sum({s}n))",
    "yy": "sum({s}yy + {s}n * {dy} * {dy}) - try_divide(pow(sum({s}n * {dy}), 2), sum({s}n))",
    "tt": "sum({s}tt + {s}n * {dt} * {dt}) - try_divide(pow(sum({s}n * {dt}), 2), sum({s}n))",
    "ty": "sum({s}ty + {s}n * {dt} * {dy}) - try_divide(sum({s}n * {dt}) * sum({s}n * {dy}), sum({s}n))",
}
_STATISTIC_EXPRS = {
    "mean": "{s}mean",
    "max": "{s}max",
    "min": "{s}min",
    "std": "if({s}n > 1, sqrt(try_divide(greatest({s}yy, 0), {s}n - 1)), NULL)",
    "last": "{s}last",
    "slope": "try_divide({s}ty, {s}tt)",
}


def count_readings(
    readings: DataFrame, keys: Sequence[str] = ("jid", "segment")
) -> DataFrame:
    """Count the readings per job, which :func:`summarize_readings` uses to choose its partitioning."""
    array_keys = _array_keys(readings, keys)
    fanout = math.prod((F.size(key) for key in array_keys), start=F.lit(1))
    return readings.groupBy(*(key for key in keys if key not in array_keys)).agg(
        F.sum(fanout).alias("_size")
    )


def summarize_readings(
    readings: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    rules: Rules,
    job_sizes: DataFrame | None = None,
) -> DataFrame:
    """Aggregate readings, which must have a ``time`` and a ``start_time``, to one row per group of ``keys``.

    Each row holds the minimum of each of the ``attributes``, ``last_time``, ``n_rows_in_window``,
    ``n_hosts_in_window`` and the statistics, which are null where they are not finite. If a key is an array, a reading
    belongs to the group of each of its non-null elements. The readings are counted eagerly and scanned again later.
    The counts only affect partitioning, so callers can pass the :func:`count_readings` of a superset as ``job_sizes``.
    """
    job_keys = [key for key in keys if key not in _array_keys(readings, keys)]
    job_sizes = count_readings(readings, keys) if job_sizes is None else job_sizes
    # One row for each large job; all other jobs are grouped under a null key.
    large_job_key = F.when(
        F.col("_size") > MAX_UNSHARDED_READINGS, F.struct(*job_keys)
    ).alias("_large")
    size_summary = checkpoint(
        job_sizes.groupBy(large_job_key).agg(F.sum("_size").alias("_size"))
    )
    n_rows, n_large = size_summary.agg(
        F.coalesce(F.sum("_size"), F.lit(0)), F.count("_large")
    ).first()
    n_cores = readings.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(math.ceil(n_rows / MIN_READINGS_PER_TASK), n_cores),
        math.ceil(n_rows / MAX_READINGS_PER_TASK),
        1,
    )
    if not n_large:
        return _summarize_unsharded(readings, keys, attributes, rules, n_partitions)

    large_jobs = SkewAwareLookup(
        size_summary.filter(F.col("_large").isNotNull()).select("_large.*"), job_keys
    )
    unsharded_stats = _summarize_unsharded(
        large_jobs.not_matching(readings), keys, attributes, rules, n_partitions
    )
    return unsharded_stats.unionByName(
        _summarize_sharded(large_jobs.matching(readings), keys, attributes, rules)
    )


def _summarize_unsharded(
    readings: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    rules: Rules,
    n_partitions: int,
) -> DataFrame:
    """Aggregate with a single shuffle by job. Array keys are exploded only after the shuffle."""
    string_cols = [
        name
        for name, dtype in readings.dtypes
        if name in attributes and dtype == "string"
    ]
    non_string_cols = [name for name in attributes if name not in string_cols]
    job_keys = [key for key in keys if key not in _array_keys(readings, keys)]
    projected = readings.select(
        *dict.fromkeys([*keys, *attributes, "host", "time", *rules.signals])
    )
    partitioned = _explode_array_keys(
        projected.repartition(n_partitions, *job_keys).withColumn(
            "_at", reading_time_micros()
        ),
        keys,
    )

    window = f"PARTITION BY {', '.join(keys)} ORDER BY host NULLS LAST"
    over_partition = (
        f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    latest = {
        "latest": f"max(if({{v}} IS NULL, NULL, struct(_at AS at, {{v}} AS value))) {over_partition}"
    }
    offsets = {
        "dt": "if({v} IS NULL, NULL, _at - {s}latest.at) / 1e6",
        "dy": "{v} - {s}latest.value",
    }
    windowed = partitioned.selectExpr(
        *(f"`{name}`" for name in partitioned.columns if name not in string_cols),
        *(f"min({name}) {over_partition} AS {name}" for name in string_cols),
        f"dense_rank() OVER ({window}) AS _host_number",
        *_expand_signal_templates(latest, rules),
    ).selectExpr("*", *_expand_signal_templates(offsets, rules))
    aggregates = [
        *(f"min({name}) AS {name}" for name in non_string_cols),
        "max(time) AS last_time",
        "count(*) AS n_rows_in_window",
        "bigint(max(if(host IS NULL, 0, _host_number))) AS n_hosts_in_window",
        *_expand_signal_templates(_WHOLE_JOB_AGGS, rules),
    ]
    return _finalize_statistics(
        _aggregate_by_keys(windowed, [*keys, *string_cols], aggregates),
        keys,
        attributes,
        rules,
    )


def _summarize_sharded(
    readings: DataFrame, keys: Sequence[str], attributes: Sequence[str], rules: Rules
) -> DataFrame:
    """Aggregate by cell, then host shard, then job, so that no single task processes all of a job's readings."""
    string_cols = [
        name
        for name, dtype in readings.dtypes
        if name in attributes and dtype == "string"
    ]
    common_aggs = [
        *(f"min({name}) AS {name}" for name in attributes if name not in string_cols),
        "max(last_time) AS last_time",
    ]

    offset_secs = F.pmod(
        F.floor(micros_between(F.col("start_time"), F.col("time")) / 1e6),
        F.lit(_CELL_SECONDS),
    )
    bucketed = readings.withColumns(
        {
            "_second": offset_secs,
            "_origin": reading_time_micros() - offset_secs * 1_000_000,
        }
    )
    cell_stats = _aggregate_by_keys(
        bucketed.withColumnRenamed("time", "last_time"),
        [*keys, *string_cols, "host", "_origin"],
        [
            *common_aggs,
            "count(*) AS n_rows_in_window",
            *_expand_signal_templates(_READING_AGGS, rules),
        ],
    )

    def merge_partials(
        partials: DataFrame,
        group_keys: Sequence[str],
        order_by: str,
        host_count_expr: str,
        *window_templates: str,
    ) -> DataFrame:
        window = f"PARTITION BY {', '.join(group_keys)} ORDER BY {order_by}"
        over_partition = (
            f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        )
        latest = {
            "latest": f"max(struct({{s}}last_at AS at, {{s}}last AS value)) {over_partition}"
        }
        windowed = partials.selectExpr(
            *(name for name in partials.columns if name not in string_cols),
            *(f"min({name}) {over_partition} AS {name}" for name in string_cols),
            *(template.format(window) for template in window_templates),
            *_expand_signal_templates(latest, rules),
        )
        count_aggs = [
            "sum(n_rows_in_window) AS n_rows_in_window",
            f"bigint({host_count_expr}) AS n_hosts_in_window",
        ]
        return _aggregate_by_keys(
            windowed,
            [*group_keys, *string_cols],
            [*common_aggs, *count_aggs, *_expand_signal_templates(_MERGE_AGGS, rules)],
        )

    sharded = _explode_array_keys(cell_stats, keys).withColumn(
        "_shard", F.pmod(F.hash("host"), F.lit(HOST_SHARDS))
    )
    distinct_hosts_expr = "max(if(host IS NULL, 0, _host_number))"
    host_rank_template = "dense_rank() OVER ({}) AS _host_number"
    shard_stats = merge_partials(
        sharded,
        [*keys, "_shard"],
        "host NULLS LAST",
        distinct_hosts_expr,
        host_rank_template,
    )
    return _finalize_statistics(
        merge_partials(shard_stats, keys, "_shard", "sum(n_hosts_in_window)"),
        keys,
        attributes,
        rules,
    )


def _array_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [key for key in keys if isinstance(rows.schema[key].dataType, ArrayType)]


def _explode_array_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key in _array_keys(rows, keys):
        rows = rows.withColumn(key, F.explode_outer(key)).dropna(subset=key)
    return rows


def _finalize_statistics(
    jobs: DataFrame, keys: Sequence[str], attributes: Sequence[str], rules: Rules
) -> DataFrame:
    """Compute the final statistics, replacing non-finite values with null.

    Each signal uses one ``transform``, because an expression per statistic generates a method too large for the JVM to
    compile.
    """
    statistics_sql = ", ".join(_STATISTIC_EXPRS[name] for name in rules.statistics)
    finite = {
        "finite": f"transform(array({statistics_sql}), x -> if(abs(x) < double('inf'), x, NULL))"
    }
    statistics = [
        f"_{signal}_finite[{index}] AS {signal}_{name}"
        for signal in rules.signals
        for index, name in enumerate(rules.statistics)
    ]
    base_cols = [
        *keys,
        *attributes,
        "last_time",
        "n_rows_in_window",
        "n_hosts_in_window",
    ]
    return jobs.selectExpr(
        *base_cols, *_expand_signal_templates(finite, rules)
    ).selectExpr(*base_cols, *statistics)


def _aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], aggregates: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(*map(F.expr, aggregates))


def _expand_signal_templates(templates: Mapping[str, str], rules: Rules) -> list[str]:
    """Render each SQL template for each signal, aliased as ``_<signal>_<field>``."""
    expressions = []
    for signal in rules.signals:
        prefix = f"_{signal}_"
        substitutions = {
            "s": prefix,
            "v": f"`{signal}`",
            "t": f"if(`{signal}` IS NULL, NULL, _second)",
            "dt": f"(({prefix}last_at - {prefix}latest.at) / 1e6 + {prefix}lag)",
            "dy": f"({prefix}mean - {prefix}latest.value)",
        }
        expressions += [
            f"{template.format(**substitutions)} AS {prefix}{field}"
            for field, template in templates.items()
        ]
    return expressions
