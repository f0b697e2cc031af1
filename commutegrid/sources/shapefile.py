"""Shapefiles as a distributed source.

Format: ESRI, *Shapefile Technical Description* (1998) for ``.shp``/``.shx``,
and dBASE III for the ``.dbf`` attribute table; ``.prj`` holds the coordinate
system as WKT and ``.cpg`` the text encoding.

A layer is a folder of shapefile parts (one ``.shp`` with its ``.shx``,
``.dbf``, ``.prj`` and ``.cpg`` per part).  Files are listed by Spark and each
part is decoded in ranges of records, one task per range; the driver reads only
the attribute header and the coordinate system text of one part.  A part
without its index or attributes, or with fewer attributes than shapes, is an
error.

Type conventions: text fields (``C``) are strings with trailing blanks removed,
and blank fields are NULL; numeric fields without decimals are ``int`` up to
9 characters wide and ``bigint`` beyond; other numeric fields are ``double``.
"""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from pyspark.sql.pandas.types import to_arrow_schema

from ..functions import crs as crs_mod
from ..functions import text
from ..functions.geometry import GEOMETRY, with_crs
from ..functions.text import clean_names

# Decoding runs in Python workers; ship these modules with the task.
for module in (sys.modules[__name__], text):
    cloudpickle.register_pickle_by_value(module)

NULL_SHAPE, POINT, POLYLINE, POLYGON = 0, 1, 3, 5
HEADER_BYTES = 100
# Records decoded by one task: larger parts are split into ranges through their .shx index.
RECORDS_PER_TASK = 20_000


# ---------------------------------------------------------------- decoding


def dbf_fields(header: bytes) -> list[tuple[str, str, int, int]]:
    """(name, type, length, decimals) of every field described in a dBASE III header.

    Texts of more than 255 bytes have the upper byte of their length where numbers have their decimals.  Some files put other
    things there, so the length of a whole record tells which reading is meant.
    """
    fields = []
    pos = 32
    while pos < len(header) and header[pos] != 0x0D:
        raw = header[pos:pos + 32]
        name = raw[:11].split(b"\x00", 1)[0].decode("ascii").strip()
        fields.append((name, chr(raw[11]), raw[16], raw[17]))
        pos += 32
    if 1 + sum(length for _, _, length, _ in fields) != struct.unpack("<H", header[10:12])[0]:
        fields = [(name, kind, length + 256 * decimals, 0) if kind == "C" else (name, kind, length, decimals)
                  for name, kind, length, decimals in fields]
    return fields


def field_type(kind: str, length: int, decimals: int):
    if kind == "C":
        return StringType()
    if kind in ("N", "F") and decimals == 0:
        return IntegerType() if length <= 9 else LongType()
    if kind in ("N", "F"):
        return DoubleType()
    return StringType()


def attribute_schema(header: bytes) -> StructType:
    fields = dbf_fields(header)
    names = clean_names([field[0] for field in fields])
    return StructType([StructField(n, field_type(k, ln, d)) for n, (_, k, ln, d) in zip(names, fields)])


def _number(text: str, decimals: int) -> int | float | None:
    text = text.strip()
    return None if text in ("", "*" * len(text)) else int(text) if decimals == 0 else float(text)


def dbf_columns(data: bytes, fields: list[tuple[str, str, int, int]], record_len: int, wanted: list[int],
                encoding: str) -> tuple[np.ndarray, list[list]]:
    """Which of the consecutive dBASE records in ``data`` are in use, and these records' values of the wanted fields."""
    records = np.frombuffer(data, np.uint8).reshape(-1, record_len)
    used = records[:, 0] != ord("*")
    starts, columns = np.cumsum([1, *(length for _, _, length, _ in fields)]), []
    for at in wanted:
        _, kind, length, decimals = fields[at]
        cells = np.ascontiguousarray(records[used, starts[at]:starts[at + 1]]).view(f"S{length}").ravel().tolist()
        texts = [cell.decode(encoding).rstrip(" \x00") for cell in cells]
        columns.append([_number(text, decimals) for text in texts] if kind in ("N", "F") else [text or None for text in texts])
    return used, columns


def _area2(ring: np.ndarray) -> float:
    """Twice the signed area of a closed ring."""
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1])


def _encloses(ring: np.ndarray, point: np.ndarray) -> bool:
    """Whether a point lies inside a closed ring, by the edges that a ray to its right crosses."""
    crossed = (ring[:-1, 1] > point[1]) != (ring[1:, 1] > point[1])
    (ax, ay), (bx, by) = ring[:-1][crossed].T, ring[1:][crossed].T
    return bool(np.count_nonzero(point[0] < ax + (point[1] - ay) * (bx - ax) / (by - ay)) % 2)


def _rings_to_polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group shapefile rings (outer clockwise, holes counter-clockwise) into polygons.

    Rings come in any order: a hole belongs to the smallest outer ring around it.  A hole without one is an exterior.
    Exteriors become counter-clockwise and holes clockwise.
    """
    polygons = [[ring[::-1]] for ring in rings if _area2(ring) <= 0]
    shells = list(polygons)
    for ring in rings:
        if _area2(ring) > 0:
            around = [polygon for polygon in shells if any(_encloses(polygon[0], point) for point in ring[:2])]
            if around:
                min(around, key=lambda polygon: _area2(polygon[0])).append(ring[::-1])
            else:
                polygons.append([ring])
    return polygons


def decode_shape(content: bytes) -> tuple[str, list[list[np.ndarray]]] | None:
    """One record's kind of geometry and its parts: lists of rings or paths, each an array of points."""
    (shape_type,) = struct.unpack("<i", content[:4])
    if shape_type == NULL_SHAPE:
        return None
    if shape_type == POINT:
        return "Point", [[np.frombuffer(content, "<f8", 2, 4).reshape(1, 2)]]
    if shape_type not in (POLYLINE, POLYGON):
        raise ValueError(f"unsupported shape type {shape_type}")
    num_parts, num_points = struct.unpack("<2i", content[36:44])
    starts = np.frombuffer(content, "<i4", num_parts, 44)
    paths = np.split(np.frombuffer(content, "<f8", 2 * num_points, 44 + 4 * num_parts).reshape(-1, 2), starts[1:])
    if shape_type == POLYLINE:
        return "LineString" if len(paths) == 1 else "MultiLineString", [[path] for path in paths]
    polygons = _rings_to_polygons(paths)
    return "Polygon" if len(polygons) == 1 else "MultiPolygon", polygons


def geometry_column(shapes: list[tuple[str, list[list[np.ndarray]]] | None]) -> pa.StructArray:
    """Decoded shapes as one Arrow column; the points of all of them are laid out in one piece."""
    def nested(values: pa.Array, groups: list) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, groups)]), pa.int32()), values)

    parts = [shape[1] if shape else [] for shape in shapes]
    rings = list(chain.from_iterable(parts))
    paths = list(chain.from_iterable(rings))
    x, y = np.concatenate([np.zeros((0, 2)), *paths]).T
    points = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])
    column = nested(nested(nested(points, paths), rings), parts)
    kinds = pa.array([shape and shape[0] for shape in shapes], pa.string())
    return pa.StructArray.from_arrays([kinds, column], ["kind", "parts"], mask=pa.array([shape is None for shape in shapes], pa.bool_()))


def arrow_uri(path: str) -> str:
    """A URI that Arrow's file systems open: Spark lists local files as ``file:/x``."""
    for scheme, known in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "file:///dbfs/")):
        if path.startswith(scheme):
            return known + path[len(scheme):].lstrip("/")
    if path.startswith("file:"):
        return "file:///" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return "file://" + path
    return path


def read_bytes(path: str, offset: int, length: int) -> bytes:
    """``length`` bytes of a file from ``offset`` (fewer at the end of the file)."""
    import pyarrow.fs as pafs
    fs, inner = pafs.FileSystem.from_uri(arrow_uri(path))
    with fs.open_input_file(inner) as f:
        return f.read_at(max(length, 0), offset)


def decode_range(shp: str, shx: str, dbf: str, encoding: str, start: int, count: int, schema: pa.Schema) -> pa.RecordBatch:
    """Records ``start`` .. ``start + count - 1`` of one part, with the columns of ``schema`` alone.

    The ``.shx`` index gives each record's offset and length, so only the
    bytes of these records are read from ``.shp``, and none without a geometry
    column; ``.dbf`` records have a fixed length and are read as one slice.
    Deleted records are skipped.
    """
    n_dbf, header_len, record_len = struct.unpack("<IHH", read_bytes(dbf, 4, 8))
    fields = dbf_fields(read_bytes(dbf, 0, header_len))
    if n_dbf < start + count:
        raise ValueError(f"{dbf} has {n_dbf} records, fewer than its shapes")
    names = clean_names([field[0] for field in fields])
    wanted = [name for name in schema.names if name != "geometry"]
    used, values = dbf_columns(read_bytes(dbf, header_len + start * record_len, count * record_len), fields, record_len,
                               [names.index(name) for name in wanted], encoding)
    columns = dict(zip(wanted, values, strict=True))
    if "geometry" in schema.names:
        index = np.frombuffer(read_bytes(shx, HEADER_BYTES + 8 * start, 8 * count), ">i4").reshape(-1, 2).astype(np.int64) * 2
        first, end = int(index[0, 0]), int(index[-1].sum()) + 8
        data = read_bytes(shp, first, end - first)
        columns["geometry"] = geometry_column([decode_shape(data[at - first + 8:at - first + 8 + size]) for at, size in index[used].tolist()])
    return pa.RecordBatch.from_arrays([columns[field.name] if field.name == "geometry" else pa.array(columns[field.name], field.type)
                                       for field in schema], schema.names)


def _decode_ranges(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            encoding = "latin-1"
            if part["cpg"] is not None:
                encoding = read_bytes(part["cpg"], 0, 64).decode("ascii").strip() or "utf-8"
            yield decode_range(part["shp"], part["shx"], part["dbf"], encoding, part["start"], part["count"], schema)


def _wkt_parameters(text: str) -> dict[str, float]:
    found = re.findall(r'parameter\["([a-z_0-9]+)",(-?[0-9.e+-]+)\]', text)
    return {k: float(v) for k, v in found}


def crs_from_wkt(wkt: str) -> str:
    """Name of the supported coordinate system a ``.prj`` text describes.

    Projected systems are recognised by their method and standard parallels;
    anything else is rejected rather than guessed.
    """
    text = wkt.replace(" ", "").lower()
    if text.startswith("geogcs") or text.startswith("geogcrs"):
        return crs_mod.LONLAT
    params = _wkt_parameters(text)
    parallels = (params.get("standard_parallel_1"), params.get("standard_parallel_2"))
    for proj, method in ((crs_mod.STATE_PLANE_FT, "lambert_conformal_conic"), (crs_mod.CA_ALBERS, "albers")):
        if method in text and None not in parallels and \
                abs(parallels[0] - proj.lat1) < 1e-6 and abs(parallels[1] - proj.lat2) < 1e-6:
            return proj.name
    raise ValueError("unsupported coordinate system in .prj")


def read_shapefile(spark: SparkSession, path: str, records_per_task: int = RECORDS_PER_TASK,
                   columns: list[str] | None = None) -> DataFrame:
    """Read the shapefile parts below ``path`` into a feature table tagged with its coordinate system.

    Files are listed without their contents.  Each part's record count comes
    from the size of its ``.shx`` index, and the part is cut into ranges of at
    most ``records_per_task`` records; every range is decoded by one task that
    reads only its own slices of the files.  The driver reads the attribute
    header of one ``.dbf`` and the ``.prj`` text.  With ``columns``, only these
    are decoded, and shapes are left unread without ``geometry``.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
               .select("path", "length",
                       F.regexp_extract("path", r"^(.*)\.([^./]+)$", 1).alias("stem"),
                       F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("ext"))
               .filter(F.col("ext").isin("shp", "shx", "dbf", "prj", "cpg")))
    first_dbf = listing.filter(F.col("ext") == "dbf").select("path").first()
    if first_dbf is None:
        raise FileNotFoundError(f"no shapefile parts below {path}")
    header_len = struct.unpack("<H", read_bytes(first_dbf[0], 8, 2))[0]
    attrs = attribute_schema(read_bytes(first_dbf[0], 0, header_len))
    first_prj = listing.filter(F.col("ext") == "prj").select("path").first()
    crs = crs_from_wkt(read_bytes(first_prj[0], 0, 65536).decode("utf-8")) if first_prj else crs_mod.LONLAT

    def file_of(ext: str) -> F.Column:
        return F.max(F.when(F.col("ext") == ext, F.col("path"))).alias(ext)

    parts = (listing.filter(F.col("ext").isin("shp", "shx", "dbf", "cpg")).groupBy("stem")
             .agg(*[file_of(e) for e in ("shp", "shx", "dbf", "cpg")],
                  F.max(F.when(F.col("ext") == "shx", F.col("length"))).alias("shx_length"))
             .withColumn("records", ((F.col("shx_length") - HEADER_BYTES) / 8).cast("long"))
             .filter(F.coalesce(F.col("records") > 0, F.lit(True))))
    torn = parts.filter(F.col("shp").isNull() | F.col("shx").isNull() | F.col("dbf").isNull()).select("stem").first()
    if torn is not None:
        raise FileNotFoundError(f"{torn[0]} lacks its .shp, .shx or .dbf file")
    step = max(int(records_per_task), 1)
    ranges = (parts.select("shp", "shx", "dbf", "cpg", "records",
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("records") - 1,
                                                F.lit(step).cast("long"))).alias("start"))
              .withColumn("count", F.least(F.lit(step).cast("long"), F.col("records") - F.col("start")))
              .drop("records"))
    # One task per range; the range table is small, so it is counted to set the partitions exactly.
    ranges = ranges.repartition(max(ranges.count(), 1))
    schema = StructType([*attrs.fields, StructField("geometry", GEOMETRY)])
    if columns is not None:
        schema = StructType([schema[name] for name in columns])
    arrow = to_arrow_schema(schema)
    table = ranges.select("shp", "shx", "dbf", "cpg", "start", "count").mapInArrow(lambda it: _decode_ranges(it, arrow), schema)
    return with_crs(table, "geometry", crs) if "geometry" in schema.names else table
