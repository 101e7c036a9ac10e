"""ASCII grid (Esri ``.asc``) reader: band headers and row-band tiles.

Each file is read by one task, streaming its lines: the header gives the
grid size, corner, cell size and nodata value, and every ``block_rows``
lines of cells become one tile row.  Memory per task stays at one block.
Rows follow ``raster_bands`` and ``raster_tiles``; an unreadable file gives
a header row with its error.
"""

from __future__ import annotations

import io
import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.sources.files import _fs_and_path
from lakegrid.sources.geotiff import HEADER_SCHEMA

BLOCK_ROWS = 64
HEADER_KEYS = ("ncols", "nrows", "xllcorner", "xllcenter", "yllcorner", "yllcenter", "cellsize", "nodata_value")


def _parse(uri: str, block_rows: int):
    """Yield ('h', header tuple) once, then ('t', tile dict) per block of rows."""
    filesystem, path = _fs_and_path(uri)
    with filesystem.open_input_stream(path) as raw:
        text = io.TextIOWrapper(raw, encoding="ascii", errors="replace")
        head, first_row = {}, None
        for line in text:
            parts = line.split()
            if not parts:
                continue
            if parts[0].lower() in HEADER_KEYS:
                head[parts[0].lower()] = float(parts[1])
                continue
            first_row = parts
            break
        ncols, nrows, size = int(head["ncols"]), int(head["nrows"]), head["cellsize"]
        x0 = head["xllcorner"] if "xllcorner" in head else head["xllcenter"] - size / 2
        y0 = head["yllcorner"] if "yllcorner" in head else head["yllcenter"] - size / 2
        top = y0 + nrows * size
        yield "h", (uri, 1, 1, "AAIGrid", ncols, nrows, None, [x0, size, 0.0, top, 0.0, -size], "Float64",
                    head.get("nodata_value"), None, ncols, block_rows, None)
        values, y, start = [], 0, 0

        def flush():
            rows = len(values) // ncols
            return {"file_path": uri, "band": 1, "x0": 0, "y0": start, "width": ncols, "height": rows,
                    "cell_values": values[:rows * ncols]}

        pending = [first_row] if first_row else []
        for line in itertools.chain(pending, (ln.split() for ln in text)):
            if not line:
                continue
            values.extend(float(v) for v in line)
            while len(values) >= ncols * block_rows:
                chunk = values[:ncols * block_rows]
                yield "t", {"file_path": uri, "band": 1, "x0": 0, "y0": y, "width": ncols, "height": block_rows,
                            "cell_values": chunk}
                values = values[ncols * block_rows:]
                y += block_rows
            start = y
        if values:
            yield "t", flush()


def read_ascii_grid(uris: DataFrame, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """(band headers, tiles) of the ASCII grid files in column ``uri``."""
    spark = uris.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    head_schema = spark.createDataFrame([], HEADER_SCHEMA).schema
    from pyspark.sql.pandas.types import to_arrow_schema
    head_arrow = to_arrow_schema(head_schema)
    tile_arrow = pa.schema([("file_path", pa.string()), ("band", pa.int32()), ("x0", pa.int32()), ("y0", pa.int32()),
                            ("width", pa.int32()), ("height", pa.int32()), ("cell_values", pa.list_(pa.float64()))])
    files = uris.select("uri").distinct().repartition(n, "uri")

    def heads(batches):
        for batch in batches:
            rows = []
            for uri in batch.column("uri").to_pylist():
                try:
                    kind, row = next(_parse(uri, block_rows))
                    rows.append(row)
                except Exception as exc:  # an unreadable file is a header row with its error
                    rows.append((uri,) + (None,) * 12 + (f"{type(exc).__name__}: {exc}",))
            yield pa.RecordBatch.from_pylist([dict(zip(head_schema.fieldNames(), r)) for r in rows], schema=head_arrow)

    def tiles(batches):
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                out = []
                try:
                    for kind, item in _parse(uri, block_rows):
                        if kind == "t":
                            out.append(item)
                            if len(out) >= 16:
                                yield pa.RecordBatch.from_pylist(out, schema=tile_arrow)
                                out = []
                except Exception:  # reported by the header job
                    out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=tile_arrow)

    headers = files.mapInArrow(heads, head_schema)
    cells = files.mapInArrow(tiles, "file_path string, band int, x0 int, y0 int, width int, height int, cell_values array<double>")
    return headers, cells.select(F.xxhash64("file_path", "band", "x0", "y0").alias("tile_id"), "*")
