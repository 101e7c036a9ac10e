"""Self-contained STAC catalog documents from the catalog tables.

Documents are built as DataFrame rows (one JSON text per catalog, collection and
item, with relative links), then written by the tasks that hold them, each file
written aside and renamed.  Large folders become several items, and items are
listed in pages, so that no document grows with the number of objects in a folder.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegrid.functions.paths import path_key_value
from lakegrid.sources.files import _fs_and_path

STAC_VERSION = "1.0.0"
# About how many assets an item holds and how many items a page lists.
ASSETS_PER_ITEM = 500
ITEMS_PER_PAGE = 500


def _link(rel: str, depth: Column, target: Column, media: str = "application/json") -> Column:
    """A relative link from a document ``depth`` folders below the root to ``target``, a path from the root."""
    up = F.when(depth == 0, F.lit("./")).otherwise(F.repeat(F.lit("../"), depth.cast("int")))
    return F.struct(F.lit(rel).alias("rel"), F.concat(up, target).alias("href"), F.lit(media).alias("type"))


def _folder(node: Column) -> Column:
    """Folder of a catalog node, from the root; the root's own is empty."""
    return F.when(node == "root", F.lit("")).otherwise(F.concat(node, F.lit("/")))


def _document(node: Column) -> Column:
    """Path of a catalog node's document; a domain and type make a collection, all others are catalogs."""
    return F.concat(_folder(node), F.when(node.contains("/"), F.lit("collection.json")).otherwise(F.lit("catalog.json")))


def _in_shares(rows: DataFrame, group: list[str], by: str, size: int, name: str) -> DataFrame:
    """Rows with the number of their share of the group; rows are hashed to shares of about ``size`` rows."""
    shares = rows.groupBy(*group).agg(F.ceil(F.count("*") / F.lit(size)).alias("shares"))
    return rows.join(shares, group).withColumn(name, F.pmod(F.xxhash64(by), F.col("shares")).cast("int")).drop("shares")


def catalog_documents(tree: DataFrame, assets: DataFrame, assets_per_item: int = ASSETS_PER_ITEM,
                      items_per_page: int = ITEMS_PER_PAGE) -> DataFrame:
    """Rows (doc_path, kind, id, body) for every node of ``tree``, every page and every item of ``assets``.

    ``tree`` is the catalog tree (node_id, parent_id, depth, children); ``assets`` the
    catalog assets.  Paths are relative to the catalog root.  A collection's extent in
    time is that of its objects' changes; in space it is the whole world, since object
    listings hold no coordinates.
    """
    place = F.concat("item", F.lit("/x"))
    domain, kind = path_key_value(place, "domain"), path_key_value(place, "type")
    node = (F.when(domain.isNull(), F.lit("root")).when(kind.isNull(), F.concat(F.lit("domain="), domain))
            .otherwise(F.concat(F.lit("domain="), domain, F.lit("/type="), kind)))
    parts = _in_shares(assets, ["bucket", "item"], "asset_key", assets_per_item, "part")
    items = parts.groupBy("bucket", "item", "part").agg(
        F.map_from_entries(F.collect_list(F.struct("asset_key", F.struct(
            F.col("href").alias("href"), F.col("media_type").alias("type"), F.col("s3_href").alias("alternate_href"),
            F.col("size").alias("file:size"), F.col("geoparquet").alias("geoparquet_version"))))).alias("assets"),
        F.min("last_modified").alias("first"), F.max("last_modified").alias("last")).withColumn("node_id", node)
    # A readable start, then a digest of what the item holds: unique, and short enough for a file name.
    readable = F.left(F.regexp_replace(F.concat_ws("-", "bucket", "item"), r"[^A-Za-z0-9._=-]+", "_"), F.lit(60))
    digest = F.left(F.sha2(F.concat_ws("\n", "bucket", "item", "part"), 256), F.lit(16))
    items = _in_shares(items.withColumn("id", F.concat(readable, F.lit("-"), digest)), ["node_id"], "id", items_per_page, "page")
    node_depth = F.when(F.col("node_id") == "root", 0).otherwise(F.size(F.split("node_id", "/")))
    items = items.withColumn("folder", F.concat(_folder(F.col("node_id")), F.lit("items-"), "page", F.lit("/"))).withColumn(
        "depth", node_depth + 1).withColumn("doc_path", F.concat("folder", "id", F.lit(".json")))

    depth, root = F.col("depth"), F.lit("catalog.json")
    page_doc, node_doc = F.concat("folder", F.lit("catalog.json")), _document(F.col("node_id"))
    in_collection = F.col("node_id").contains("/")
    no_links = F.array().cast("array<struct<rel:string,href:string,type:string>>")
    item_body = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.lit(STAC_VERSION).alias("stac_version"), "id",
        F.when(in_collection, F.col("node_id")).alias("collection"),
        F.struct(F.col("last").alias("datetime"), "bucket", F.col("item").alias("prefix")).alias("properties"),
        F.concat(F.array(_link("root", depth, root), _link("parent", depth, page_doc)),
                 F.when(in_collection, F.array(_link("collection", depth, node_doc))).otherwise(no_links)).alias("links"),
        "assets"))
    # STAC wants a geometry even where there is none, while other fields without a value must be absent.
    item_docs = items.select("doc_path", F.lit("Item").alias("kind"), "id",
                             F.concat(F.lit('{"geometry":null,'), F.substr(item_body, F.lit(2))).alias("body"))

    pages = items.groupBy("node_id", "page", "folder", "depth").agg(
        F.sort_array(F.collect_list("doc_path")).alias("docs"), F.min("first").alias("first"), F.max("last").alias("last"))
    page_id = F.concat("node_id", F.lit("/items-"), "page")
    page_docs = pages.select(page_doc.alias("doc_path"), F.lit("Catalog").alias("kind"), page_id.alias("id"), F.to_json(F.struct(
        F.lit("Catalog").alias("type"), F.lit(STAC_VERSION).alias("stac_version"), page_id.alias("id"),
        F.concat(F.lit("Items of "), "node_id").alias("description"),
        F.concat(F.array(_link("root", depth, root), _link("parent", depth, node_doc)),
                 F.transform("docs", lambda d: _link("item", depth, d, "application/geo+json"))).alias("links"))).alias("body"))

    listed = pages.groupBy("node_id").agg(F.sort_array(F.collect_list(page_doc)).alias("pages"), F.min("first").alias("first"),
                                          F.max("last").alias("last"))
    nodes = tree.join(listed, "node_id", "left")
    kind = F.when(depth == 2, F.lit("Collection")).otherwise(F.lit("Catalog"))
    extent = F.struct(
        F.struct(F.array(F.array(*map(F.lit, (-180.0, -90.0, 180.0, 90.0)))).alias("bbox")).alias("spatial"),
        F.struct(F.array(F.array("first", "last")).alias("interval")).alias("temporal"))
    above = F.when(depth > 0, F.array(_link("parent", depth, _document(F.col("parent_id"))))).otherwise(no_links)
    below = F.concat(F.transform("children", _document), F.coalesce("pages", F.array().cast("array<string>")))
    node_body = F.to_json(F.struct(
        kind.alias("type"), F.lit(STAC_VERSION).alias("stac_version"), F.col("node_id").alias("id"),
        F.concat(F.lit("Lake "), "node_id").alias("description"), F.when(depth == 2, F.lit("proprietary")).alias("license"),
        F.when(depth == 2, extent).alias("extent"),
        F.concat(F.array(_link("root", depth, root)), above, F.transform(below, lambda d: _link("child", depth, d))).alias("links")))
    node_docs = nodes.select(_document(F.col("node_id")).alias("doc_path"), kind.alias("kind"), F.col("node_id").alias("id"),
                             node_body.alias("body"))
    return node_docs.unionByName(page_docs).unionByName(item_docs)


def write_documents(docs: DataFrame, out_root: str) -> DataFrame:
    """Write each document under ``out_root``; returns (doc_path, kind, id, bytes)."""
    root = out_root.rstrip("/")

    def write(frames):
        for frame in frames:
            sizes = []
            for name, body in zip(frame["doc_path"], frame["body"], strict=True):
                system, path = _fs_and_path(f"{root}/{name}")
                system.create_dir(path.rpartition("/")[0], recursive=True)
                aside, data = f"{path}.{uuid.uuid4().hex}.partial", body.encode("utf-8")
                with system.open_output_stream(aside) as out:
                    out.write(data)
                system.move(aside, path)
                sizes.append(len(data))
            yield pd.DataFrame({"doc_path": frame["doc_path"], "kind": frame["kind"], "id": frame["id"], "bytes": sizes})

    return docs.mapInPandas(write, "doc_path string, kind string, id string, bytes long")
