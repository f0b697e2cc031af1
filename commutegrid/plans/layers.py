"""Writing feature layers: GeoJSON for web maps and Parquet feature tables.

Both writers are plain DataFrame writes, partitioned by layer, so every task
writes its own part files and no feature passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crs as crs_mod
from ..functions.geometry import crs_of, extent, point, reproject, with_crs


def _xy(v: Column) -> Column:
    return F.array(v["x"], v["y"])


def _rings(part: Column) -> Column:
    return F.transform(part, lambda r: F.transform(r, _xy))


def geojson_geometry(geom: Column) -> Column:
    """GeoJSON text of a geometry column (coordinates nested as the kind requires)."""
    parts = geom["parts"]
    rings = _rings
    coords = (F.when(geom["kind"] == "Point", F.to_json(_xy(parts[0][0][0])))
              .when(geom["kind"] == "LineString", F.to_json(F.transform(parts[0][0], _xy)))
              .when(geom["kind"] == "MultiLineString", F.to_json(rings(F.flatten(parts))))
              .when(geom["kind"] == "Polygon", F.to_json(rings(parts[0])))
              .otherwise(F.to_json(F.transform(parts, rings))))
    return F.concat(F.lit('{"type":"'), geom["kind"], F.lit('","coordinates":'), coords, F.lit("}"))


def geojson_features(df: DataFrame, layer: str, geometry: str = "geometry") -> DataFrame:
    """One GeoJSON Feature per row; every non-geometry column becomes a property."""
    props = [c for c in df.columns if c != geometry]
    properties = F.to_json(F.struct(*props)) if props else F.lit("{}")
    feature = F.concat(F.lit('{"type":"Feature","properties":'), properties,
                       F.lit(',"geometry":'), geojson_geometry(F.col(geometry)), F.lit("}"))
    return df.select(F.lit(layer).alias("layer"), feature.alias("feature"))


def write_geojson_layers(features: DataFrame, path: str) -> None:
    """Write (layer, feature) rows as newline-delimited GeoJSON, one folder per layer."""
    features.write.mode("overwrite").partitionBy("layer").text(path)


def read_geojson_layers(spark: SparkSession, path: str) -> DataFrame:
    """Read written GeoJSON layers back as (feature, layer)."""
    return spark.read.text(path).withColumnRenamed("value", "feature").select("layer", "feature")


def points_layer(df: DataFrame, x: str, y: str, crs: str) -> DataFrame:
    """Replace two coordinate columns by a Point geometry column tagged with ``crs``."""
    out = df.withColumn("geometry", point(F.col(x), F.col(y))).drop(x, y)
    return with_crs(out, "geometry", crs)


def _spread(number: Column) -> Column:
    """The lower 31 bits of a number with a gap after each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
                        (1, 0x5555555555555555)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def curve_place(bbox: Column, crs: str | None) -> Column:
    """Where the middle of a box lies on a curve through the plane that keeps near places together.

    Bits of both coordinates alternate.  Degrees and projected coordinates each have a fixed range, so layers need no
    look at their extent.
    """
    reach = 180.0 if crs == crs_mod.LONLAT else 1e8

    def cell(low: str, high: str) -> Column:
        share = ((bbox[low] + bbox[high]) / 2 + reach) / (2 * reach)
        return F.floor(F.least(F.lit(1.0), F.greatest(F.lit(0.0), share)) * ((1 << 31) - 1)).cast("long")

    return _spread(cell("xmin", "xmax")).bitwiseOR(F.shiftleft(_spread(cell("ymin", "ymax")), 1))


def write_feature_table(df: DataFrame, path: str, geometry: str = "geometry", files: int | None = None) -> None:
    """Write a feature table as Parquet with the box of each feature in ``bbox``; column metadata (the CRS) is kept.

    Features near each other share a file, so a map window touches few of them.  Without ``files``, small neighbouring
    ones are merged.
    """
    placed = df.withColumn("bbox", F.when(F.size(F.col(geometry)["parts"]) > 0, extent(F.col(geometry))))
    placed = placed.withColumn("_place", curve_place(F.col("bbox"), crs_of(df, geometry)))
    placed = placed.repartitionByRange(*([files] if files else []), "_place").sortWithinPartitions("_place").drop("_place")
    placed.write.mode("overwrite").parquet(path)


def read_window(spark: SparkSession, path: str, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """The features of a written table whose box meets a map window; files of other places are skipped."""
    bbox = F.col("bbox")
    return spark.read.parquet(path).filter((bbox["xmin"] <= xmax) & (bbox["xmax"] >= xmin) & (bbox["ymin"] <= ymax) & (bbox["ymax"] >= ymin))


def write_feature_tables(tables: dict[str, DataFrame], base: str) -> dict[str, str]:
    """Write each feature table below ``base``."""
    paths = {name: f"{base}/{name}" for name in tables}
    for name, df in tables.items():
        write_feature_table(df, paths[name])
    return paths
