"""Discovery from sitemaps to queued URLs, compared with a crawler that visits one document after another."""

import re
import xml.etree.ElementTree as ET
from collections import deque

import pytest

from skuforge.plans import discovery
from skuforge.sources.tables import SCHEMAS, read_table

API = "https://www.mirakart.example/app-api/index.php/products/details?app_version=8.6.6&product_id="
NS = discovery.DEFAULT_NAMESPACE


class Crawler:
    """Visits captured sitemaps as a single process would."""

    def __init__(self, rows):
        best = {}
        for r in rows:
            key = (r.fetched_at, r.xml is not None, r.xml or "")
            if r.sitemap_url not in best or key > best[r.sitemap_url][0]:
                best[r.sitemap_url] = (key, r)
        self.used = {url: r for url, (_, r) in best.items()}
        self.locs, self.errors = {}, {}
        for url, r in self.used.items():
            if not r.xml:
                self.errors[url] = "fetch_failed"
                continue
            try:
                tree = ET.fromstring(r.xml)
            except ET.ParseError:
                self.errors[url] = "malformed"
                continue
            self.locs[url] = [e.text.strip() for e in tree.iter() if e.tag.split("}")[-1].endswith("loc") and e.text is not None]

    def visits(self, root, max_files=500):
        queue, seen, out = deque([(root, 0)]), set(), []
        while queue and len(out) < max_files:
            url, depth = queue.popleft()
            if url in seen:
                continue
            seen.add(url)
            out.append((root, url, len(out) + 1, depth, url in self.locs))
            queue.extend((loc, depth + 1) for loc in self.locs.get(url, []) if loc.endswith(".xml") and loc not in seen)
        return out

    def products(self, root, max_files=500):
        for _, url, rank, *_ in self.visits(root, max_files):
            for pos, loc in enumerate(self.locs.get(url, [])):
                found = re.search(r"/p/(\d+)(?:[/?#]|$)", loc)
                if found and not loc.endswith(".xml"):
                    yield rank, url, pos, loc, found[1]

    @property
    def roots(self):
        return sorted(u for u in self.used if u.endswith("/sitemap.xml"))


@pytest.fixture(scope="module", params=["built", "odd"])
def case(request, spark, data_root, tmp_path_factory):
    """The given odd tables, and a built graph with cycles, several parents, dead links and a broken document."""
    if request.param == "odd":
        folder = f"{data_root}/odd"
    else:
        folder = str(tmp_path_factory.mktemp("sitemaps"))
        page = lambda *locs: "<urlset>" + "".join(f"<url><x:loc xmlns:x='u'>{loc}</x:loc></url>" for loc in locs) + "</urlset>"
        docs = {
            "h/a/sitemap.xml": page("h/2.xml", " h/1.xml ", "h/gone.xml", "h/3.xml.gz", "/p/01?x"),
            "h/b/sitemap.xml": page("h/1.xml", "h/a/sitemap.xml"),
            "h/1.xml": page("h/a/sitemap.xml", "h/deep.xml", "/p/5", "/p/5/", "/p/6x", ""), "h/2.xml": page("h/1.xml", "h/bad.xml", "/p/7#r", "  "),
            "h/deep.xml": page("/q/p/8/more", "/p/9.xml"), "h/bad.xml": "<urlset><loc>/p/1</loc>", "h/null.xml": None,
        }
        time = __import__("datetime").datetime(2026, 3, 1)
        spark.createDataFrame([(u, time, 200, x) for u, x in docs.items()], SCHEMAS["sitemap_docs"]).write.parquet(f"{folder}/sitemap_docs.parquet")
        log = [(4, 7, NS, f" {API}5\n", "leased"), (9, 2, "other", f"{API}7", "enqueued")]
        spark.createDataFrame(log, SCHEMAS["frontier_log"]).write.parquet(f"{folder}/frontier_log.parquet")
    return folder, Crawler(read_table(spark, folder, "sitemap_docs").collect())


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_locs_and_visits(spark, case):
    folder, crawler = case
    assert rows(discovery.explode_sitemap_locs(spark, folder)) == sorted((u, i, loc) for u, locs in crawler.locs.items() for i, loc in enumerate(locs))
    for cap in (500, 3):
        assert rows(discovery.traverse_sitemaps(spark, folder, cap)) == sorted(v for r in crawler.roots for v in crawler.visits(r, cap))
    assert discovery.traverse_sitemaps(spark, folder, 0).count() == 0


def test_products_and_errors(spark, case):
    folder, crawler = case
    found = [(r, u, pos, loc, i) for r in crawler.roots for _, u, pos, loc, i in crawler.products(r, 10**9)]
    assert rows(discovery.product_pages(spark, folder)) == sorted(found)
    assert rows(discovery.product_api_urls(spark, folder)) == sorted((r, u, pos, i, API + i) for r, u, pos, _, i in found)
    errors = [(r, u, crawler.errors.get(u, "missing")) for r in crawler.roots for _, u, _, _, read in crawler.visits(r, 10**9) if not read]
    assert rows(discovery.sitemap_errors(spark, folder), "root_url", "sitemap_url", "problem") == sorted(errors)


@pytest.mark.parametrize("cap", [0, 2])
def test_capped_seeding(spark, case, cap):
    folder, crawler = case
    log = read_table(spark, folder, "frontier_log").collect()
    seen = {(r.url or "").strip() for r in log if r.namespace == NS}
    batch, seq = max(r.batch_id for r in log) + 1, max(r.seq for r in log)
    capped, queued, summary = [], [], []
    for root in crawler.roots:
        found = list(crawler.products(root))[:cap or None]
        capped += [(root, n, u, pos, API + i) for n, (_, u, pos, _, i) in enumerate(found, 1)]
        before = len(queued)
        for *_, i in found:
            if API + i not in seen:
                seen.add(API + i)
                queued.append((NS, API + i, batch, seq + len(queued) + 1, "enqueued"))
        full = cap and len(found) == cap
        summary.append((root, found[-1][0] if full else len(crawler.visits(root)), len(found), len(queued) - before))
    assert rows(discovery.cap_discovery(spark, folder, max_products=cap)) == sorted(capped)
    assert rows(discovery.seed_frontier(spark, folder, max_products=cap)) == sorted(queued)
    assert rows(discovery.seed_summary(spark, folder, max_products=cap)) == sorted(summary)
