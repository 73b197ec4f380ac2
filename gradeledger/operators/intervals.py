"""Match points in time to the intervals that contain them, without a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Cell widths grow by a factor of 2 ** _SCALE_BITS from one grid to the next.
_SCALE_BITS = 3


def covering_intervals(
    points: DataFrame, intervals: DataFrame, key_col: str
) -> DataFrame:
    """For each point, count the intervals with the same key that contain it and find their minimum `label`.

    `points` has `key_col`, a unique `point_id` and an integer `at`; `intervals` has `key_col`, inclusive integer
    bounds `start` and `stop`, and an orderable `label`. The result has `covering` and `label` for each point.

    A hot key's intervals overlap so much that a range join would be quadratic. Instead, each interval is
    assigned to a grid whose cells are no wider than the interval. It covers its last cell up to `stop` and
    its few other cells from `start` onward, so one forward and one backward sweep of each cell resolve all
    points in that cell. Each point probes one cell of every grid that its key uses.
    """
    scale = F.expr(
        f"(length(bin(stop - start + 1)) - 1) DIV {_SCALE_BITS} * {_SCALE_BITS}"
    ).cast("int")
    with_scale = intervals.withColumn("scale", scale)
    segments = with_scale.selectExpr(
        "*",
        "explode(sequence(shiftright(start, scale), shiftright(stop, scale))) AS cell",
    ).withColumn("stops_here", F.expr("cell = shiftright(stop, scale)"))
    endpoints = segments.selectExpr(
        key_col,
        "scale",
        "cell",
        "if(stops_here, stop, start) AS at",
        "stops_here",
        "label",
    )

    grids = with_scale.groupBy(key_col).agg(F.collect_set("scale").alias("scales"))
    probes = (
        points.join(grids, key_col, "left")
        .selectExpr(
            key_col, "point_id", "at", "explode(coalesce(scales, array(0))) AS scale"
        )
        .withColumn("cell", F.expr("shiftright(at, scale)"))
    )

    cell_window = Window.partitionBy(key_col, "scale", "cell")
    forward = cell_window.orderBy("at")
    backward = cell_window.orderBy(F.desc("at"))
    start_label = F.expr("if(NOT stops_here, label, NULL)")
    stop_label = F.expr("if(stops_here, label, NULL)")
    coverage = endpoints.unionByName(probes, allowMissingColumns=True).select(
        key_col,
        "point_id",
        (F.count(start_label).over(forward) + F.count(stop_label).over(backward)).alias(
            "covering"
        ),
        F.least(
            F.min(start_label).over(forward), F.min(stop_label).over(backward)
        ).alias("label"),
    )
    point_coverage = coverage.filter("point_id IS NOT NULL")
    return point_coverage.groupBy(key_col, "point_id").agg(
        F.sum("covering").alias("covering"), F.min("label").alias("label")
    )
