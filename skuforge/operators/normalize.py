"""Site mappings from decoded payloads to the 12 catalog fields.

Each capture is routed by a case-sensitive substring test on its request URL to
one mapping, before its body is parsed, so every row is decoded once and only
its own mapping's expressions run on it.  A mapping builds VARIANT field values
from ``(payload, url)`` in named stages (``Stage``): every intermediate value,
its kind and its truthiness is one column, computed once per row.  Users add a
site by registering another ``SiteMapping`` ahead of the built-in ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonvalue import (
    as_price_sql, as_text_sql, is_object_sql, kind_sql, member_sql, price_bad_sql, q,
    short_truthy_sql, strict_bool_sql, text_bad_sql,
)
from ..functions.text import query_value
from ..sources.tables import CATALOG_FIELDS

TEXT_FIELDS = [f for f in CATALOG_FIELDS if f not in ("price_amount", "raw_payload")]

# The primary retailer's public site, used to make page URLs absolute.
ENVELOPE_HOST = "https://www.mirakart.example"
ENVELOPE_SITE = "mirakart"
NESTED_SITE = "velvora"

NORMALIZE_ERROR = "normalize_error"


def vstr(value) -> Column:
    """A text value (Python string or string Column) as a VARIANT."""
    col = F.lit(value) if isinstance(value, str) else value
    return col.cast("variant")


class Stage:
    """Builds columns in dependency levels, each level one projection.

    Python-like ``a or b`` chains test each operand's kind and truthiness; as
    named columns those tests are evaluated once instead of being repeated in a
    deep expression tree.  Every column is placed one level above the columns it
    refers to, so a whole mapping becomes a handful of projections.
    """

    def __init__(self, df: DataFrame, prefix: str):
        self.df, self.prefix = df, prefix
        self.levels: dict[str, int] = {}
        self.pending: list[tuple[int, str, Column]] = []

    def _add(self, col, level: int) -> str:
        name = f"{self.prefix}{len(self.levels)}"
        self.levels[name] = level
        self.pending.append((level, name, F.expr(col) if isinstance(col, str) else col))
        return name

    def value(self, col, *refs: str) -> str:
        """Add a Column (or SQL text) computed from the named columns ``refs``."""
        return self._add(col, 1 + max((self.levels.get(r, 0) for r in refs), default=0))

    def top(self, col) -> str:
        """Add a column that may refer to any column added so far."""
        return self._add(col, 1 + max(self.levels.values(), default=0))

    def build(self) -> DataFrame:
        """The DataFrame with every added column, one projection per level."""
        df = self.df
        for level in sorted({lv for lv, _, _ in self.pending}):
            df = df.select("*", *[col.alias(name) for lv, name, col in self.pending if lv == level])
        self.df, self.pending = df, []
        return df

    def kind_of(self, name: str) -> str:
        """Name of a column holding the kind of VARIANT column ``name``."""
        return self.value(kind_sql(name), name)

    def truthy_of(self, name: str) -> str:
        return self.value(short_truthy_sql(name), name)

    def first_truthy(self, *names: str) -> str:
        """Python's ``a or b or ...`` over VARIANT columns: first truthy, else the last as is."""
        sql = "CASE " + " ".join(f"WHEN {short_truthy_sql(n)} THEN {q(n)}" for n in names[:-1])
        return self.value(f"{sql} ELSE {q(names[-1])} END", *names)

    def members(self, parent: str, *keys: str) -> list[str]:
        """Names of columns holding members of the VARIANT column ``parent``."""
        return [self.value(member_sql(parent, key), parent) for key in keys]


@dataclass(frozen=True)
class SiteMapping:
    """One site's mapping: a URL test and a staged builder of field values.

    ``build(stage, payload, url)`` receives the names of the payload (VARIANT)
    and request URL columns and returns a dict of Columns: a VARIANT value for
    each catalog field it knows (missing fields are null) and optionally
    ``"_reject"``, true when the payload is misshapen for this site.
    """

    name: str
    matches: Callable[[Column], Column]
    build: Callable[[Stage, str, str], dict]


def envelope_fields(st: Stage, v: str, url: str) -> dict:
    """The primary retailer's ``{"status", "response": {...}}`` envelope, with its fallback chains."""
    (resp,) = st.members(v, "response")
    root_kind, resp_kind = st.kind_of(v), st.kind_of(resp)
    r = st.value(
        f"CASE WHEN {q(root_kind)} IN ('OBJECT', 'OBJECT<>') AND {q(resp_kind)} IN ('OBJECT', 'OBJECT<>') "
        f"THEN {q(resp)} END",
        root_kind, resp_kind, resp,
    )
    keys = [
        "id", "product_id", "productId", "sku", "sku_code", "url", "product_url", "share_url",
        "brand_name", "brand", "manufacturer", "name", "title", "product_name", "final_price",
        "discounted_price", "offer_price", "price", "mrp", "currency", "image_url", "img_url",
        "image_urls", "images", "carousel", "is_saleable", "in_stock", "is_in_stock", "availability",
        "stock_status", "ingredients", "ingredient_info", "ingredientDesc", "key_ingredients", "description",
    ]
    m = dict(zip(keys, st.members(r, *keys)))
    query_id = F.coalesce(query_value(F.col(url), "product_id"), query_value(F.col(url), "productId"))
    qid = st.value(vstr(query_id))
    pid = st.first_truthy(m["id"], m["product_id"], m["productId"], qid)
    pid_kind = st.kind_of(pid)
    pid_text = st.value(
        f"CASE WHEN {q(pid_kind)} NOT IN ('OBJECT', 'OBJECT<>', 'ARRAY') THEN {as_text_sql(pid, pid_kind)} END",
        pid, pid_kind,
    )
    has_id = F.col(pid_text).isNotNull() & (F.col(pid_text) != "")

    sku0 = st.first_truthy(m["sku"], m["sku_code"])
    sku0_true = st.truthy_of(sku0)
    sku = F.when(~F.col(sku0_true) & has_id, vstr(F.concat(F.lit(ENVELOPE_SITE + "-"), F.col(pid_text)))).otherwise(
        F.col(sku0)
    )

    page = st.first_truthy(m["url"], m["product_url"], m["share_url"])
    page_kind = st.kind_of(page)
    page_s = st.value(
        f"CASE WHEN {q(page_kind)} = 'STRING' THEN try_variant_get({q(page)}, '$', 'string') END", page, page_kind
    )
    ps = F.col(page_s)
    absolute = st.value(
        F.when(ps.startswith("/"), F.concat(F.lit(ENVELOPE_HOST), ps))
        .when(~ps.startswith("http"), F.concat(F.lit(ENVELOPE_HOST + "/"), ps))
        .otherwise(ps),
        page_s,
    )
    with_id = F.when(
        has_id & ~F.col(absolute).contains("/p/"),
        F.concat(F.regexp_replace(F.col(absolute), "/+$", ""), F.lit("/p/"), F.col(pid_text)),
    ).otherwise(F.col(absolute))
    product_url = (
        F.when(ps.isNotNull() & (ps != ""), with_id)
        .when(has_id, F.concat(F.lit(ENVELOPE_HOST + "/p/"), F.col(pid_text)))
        .otherwise(F.col(url))
    )

    brand_kind = st.kind_of(m["brand"])
    bname, bdisplay = st.members(m["brand"], "name", "displayName")
    b_obj_name = st.value(f"CASE WHEN {is_object_sql(brand_kind)} THEN {q(bname)} END", brand_kind, bname)
    b_obj_display = st.value(f"CASE WHEN {is_object_sql(brand_kind)} THEN {q(bdisplay)} END", brand_kind, bdisplay)
    b_str = st.value(f"CASE WHEN {q(brand_kind)} = 'STRING' THEN {q(m['brand'])} END", brand_kind, m["brand"])
    brand = st.first_truthy(m["brand_name"], b_obj_name, b_obj_display, b_str, m["manufacturer"])

    image0 = st.first_truthy(m["image_url"], m["img_url"])
    image0_true = st.truthy_of(image0)
    images = st.first_truthy(m["image_urls"], m["images"], m["carousel"])
    images_kind = st.kind_of(images)
    first_img = st.value(f"try_variant_get({q(images)}, '$[0]', 'variant')", images)
    first_kind = st.kind_of(first_img)
    f_url, f_image = st.members(first_img, "url", "image")
    from_obj = st.first_truthy(f_url, f_image)
    image = F.expr(
        f"CASE WHEN {q(image0_true)} THEN {q(image0)} "
        f"WHEN {q(images_kind)} = 'ARRAY' AND {q(first_img)} IS NOT NULL THEN "
        f"CASE WHEN {is_object_sql(first_kind)} THEN {q(from_obj)} ELSE {q(first_img)} END "
        f"ELSE {q(image0)} END"
    )

    stock = st.value(
        f"CASE WHEN {q(m['in_stock'])} IS NOT NULL THEN {q(m['in_stock'])} ELSE {q(m['is_in_stock'])} END",
        m["in_stock"], m["is_in_stock"],
    )
    sk, stk = st.kind_of(m["is_saleable"]), st.kind_of(stock)
    fallback = st.first_truthy(m["availability"], m["stock_status"])
    sal = m["is_saleable"]
    availability = F.expr(
        f"CASE WHEN {strict_bool_sql(sal, sk, False)} OR {strict_bool_sql(stock, stk, False)} "
        f"THEN cast('OutOfStock' as variant) "
        f"WHEN {strict_bool_sql(sal, sk, True)} OR {strict_bool_sql(stock, stk, True)} "
        f"THEN cast('InStock' as variant) ELSE {q(fallback)} END"
    )
    inr = st.value(vstr("INR"))
    return {
        "sku": sku,
        "product_url": vstr(product_url),
        "brand": F.col(brand),
        "product_name": F.col(st.first_truthy(m["name"], m["title"], m["product_name"])),
        "price_amount": F.col(st.first_truthy(
            m["final_price"], m["discounted_price"], m["offer_price"], m["price"], m["mrp"]
        )),
        "currency": F.col(st.first_truthy(m["currency"], inr)),
        "availability_status": availability,
        "ingredients_list": F.col(st.first_truthy(
            m["ingredients"], m["ingredient_info"], m["ingredientDesc"], m["key_ingredients"], m["description"]
        )),
        "image_url": image,
        "source_site": vstr(ENVELOPE_SITE),
        "source_product_id": F.expr(
            f"CASE WHEN {q(pid_text)} IS NOT NULL THEN cast({q(pid_text)} as variant) "
            f"WHEN {q(pid_kind)} IN ('OBJECT', 'OBJECT<>', 'ARRAY') THEN {q(pid)} END"
        ),
        "raw_payload": F.col(v),
    }


def nested_fields(st: Stage, v: str, url: str) -> dict:
    """The second retailer's nested document (``currentSku``, ``brand.displayName``, ...)."""
    sku, name, brand, current, image = st.members(v, "sku", "displayName", "brand", "currentSku", "primaryProductImage")
    checks = [f"NOT coalesce({is_object_sql(st.kind_of(v))}, false)"]
    for part in (brand, current, image):
        checks.append(f"({q(part)} IS NOT NULL AND NOT coalesce({is_object_sql(st.kind_of(part))}, false))")
    (brand_display,) = st.members(brand, "displayName")
    price, sellable, ingredients = st.members(current, "listPrice", "isSellable", "ingredientDesc")
    (image_url,) = st.members(image, "url")
    sellable_true, sku_true = st.truthy_of(sellable), st.truthy_of(sku)
    return {
        "_reject": F.expr(" OR ".join(checks)),
        "sku": F.col(sku),
        "product_url": vstr(F.col(url)),
        "brand": F.col(brand_display),
        "product_name": F.col(name),
        "price_amount": F.col(price),
        "currency": vstr("USD"),
        "availability_status": F.when(F.col(sellable_true), vstr("InStock")).otherwise(vstr("OutOfStock")),
        "image_url": F.col(image_url),
        "ingredients_list": F.col(ingredients),
        "source_site": vstr(NESTED_SITE),
        "source_product_id": F.when(F.col(sku_true), F.col(sku)),
        "raw_payload": F.col(v),
    }


def flat_fields(st: Stage, v: str, url: str) -> dict:
    """Flat documents of every other retailer: keys renamed one to one."""
    keys = ["sku", "brand", "name", "price", "currency", "availability", "imageUrl", "ingredients", "id"]
    m = dict(zip(keys, st.members(v, *keys)))
    id_true = st.truthy_of(m["id"])
    return {
        "_reject": F.expr(f"NOT coalesce({is_object_sql(st.kind_of(v))}, false)"),
        "sku": F.col(m["sku"]),
        "product_url": vstr(F.col(url)),
        "brand": F.col(m["brand"]),
        "product_name": F.col(m["name"]),
        "price_amount": F.col(m["price"]),
        "currency": F.col(m["currency"]),
        "availability_status": F.col(m["availability"]),
        "image_url": F.col(m["imageUrl"]),
        "ingredients_list": F.col(m["ingredients"]),
        "source_site": F.lit(None).cast("variant"),
        "source_product_id": F.when(F.col(id_true), F.col(m["id"])),
        "raw_payload": F.col(v),
    }


NESTED = SiteMapping("nested", lambda url: url.contains("velvora.example"), nested_fields)
ENVELOPE = SiteMapping("envelope", lambda url: url.contains("mirakart.example"), envelope_fields)
FLAT = SiteMapping("flat", lambda url: F.lit(True), flat_fields)

# Built-in routing order: the first mapping whose test matches the request URL wins.
BUILT_IN = (NESTED, ENVELOPE, FLAT)


def route(mappings, url: Column) -> Column:
    """Index of the first mapping whose URL test matches."""
    out = F.lit(None).cast("int")
    for i in reversed(range(len(mappings))):
        out = F.when(mappings[i].matches(url), F.lit(i)).otherwise(out)
    return out


def _typed_columns(st: Stage, values: dict) -> list[Column]:
    """Typed catalog columns from a mapping's VARIANT values, with the kind checks."""
    names = {field: st.top(col) for field, col in values.items()}
    kinds = {field: st.kind_of(n) for field, n in names.items() if not field.startswith("_")}
    cols, bad = {}, []
    for field in TEXT_FIELDS:
        if field not in names:
            cols[field] = F.lit(None).cast("string")
            continue
        cols[field] = F.expr(as_text_sql(names[field], kinds[field]))
        bad.append(text_bad_sql(kinds[field]))
    if "price_amount" in names:
        cols["price_amount"] = F.expr(as_price_sql(names["price_amount"], kinds["price_amount"]))
        bad.append(price_bad_sql(names["price_amount"], kinds["price_amount"]))
    else:
        cols["price_amount"] = F.lit(None).cast("double")
    reject = F.coalesce(F.col(names["_reject"]), F.lit(False)) if "_reject" in names else F.lit(False)
    payload = F.col(names["raw_payload"])
    st.build()
    ok = payload.isNotNull() & ~reject
    out = [F.when(ok, cols[name]).alias(name) for name in CATALOG_FIELDS if name != "raw_payload"]
    out += [
        F.when(ok, payload).alias("_payload"),
        F.when(ok, F.to_json(payload)).alias("raw_payload"),
        F.when(ok, F.expr(" OR ".join(bad) if bad else "false")).alias("_bad_type"),
        F.when(payload.isNotNull() & reject, F.lit(NORMALIZE_ERROR)).alias("error"),
    ]
    return out


def map_site(decoded: DataFrame, mapping: SiteMapping, payload_col: str = "_v", url_col: str = "url") -> DataFrame:
    """Apply one site mapping to decoded rows.

    Adds the 11 typed fields, ``_payload`` (the whole document as a VARIANT),
    ``raw_payload`` (its JSON text), ``_bad_type`` (a value of the wrong kind was
    nulled) and ``error`` (``normalize_error`` when the mapping rejects the
    payload; every field is then null).  Rows with a null payload get nulls.
    """
    st = Stage(decoded, "_nz")
    values = mapping.build(st, payload_col, url_col)
    out = _typed_columns(st, values)
    keep = [c for c in decoded.columns if c not in set(CATALOG_FIELDS) | {"error"}]
    return st.df.select(*keep, *out)


def normalize_routed(captures: DataFrame, decode_fn, mappings=BUILT_IN, url_col: str = "url") -> DataFrame:
    """Route captures by URL, then decode and map each route with only its own mapping.

    ``decode_fn`` turns captures into decoded rows with a ``_v`` payload.  The
    routes are disjoint filters of the same input and are unioned back, so every
    capture is decoded and mapped exactly once.
    """
    routed = captures.withColumn("_route", route(mappings, F.col(url_col)))
    parts = [
        map_site(decode_fn(routed.filter(F.col("_route") == i)), mapping, url_col=url_col)
        for i, mapping in enumerate(mappings)
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
