"""Extract the main text of web pages by inferring templates from equivalence classes (Arasu and Garcia-Molina, 2003).

A token is a tag or text block at a given position in the DOM tree. Tokens with the same occurrence count on each page
of a host form an equivalence class. Frequent classes that are consistently ordered and properly nested make up the
host's template. Text in the slots between template tokens is page-specific, and the article is the part of the
template whose slots contain most of that text across the host.

Occurrence vectors are hashed incrementally, page by page, so a host's pages are never collected in a single task.
"""

from collections import Counter, defaultdict
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerisk.functions.expressions import aliased_exprs
from routerisk.llm.markup import CLOSE, OPEN, TEXT, Element, Page, read_page
from routerisk.llm.workers import map_slices, apply_text_udf
from routerisk.operators.lookup import attach
from routerisk.operators.staging import checkpoint, stage
from routerisk.sources.folders import Folder

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_CONTAINER_TAGS = frozenset(["body", "main", "article", "div", "td"])

_OUTLINE_DDL = "struct<roles: array<long>, kinds: array<tinyint>, weights: array<int>, occurrences: array<int>>"
_OUTLINE_TYPE = pa.struct(
    {
        "roles": pa.list_(pa.int64()),
        "kinds": pa.list_(pa.int8()),
        "weights": pa.list_(pa.int32()),
        "occurrences": pa.list_(pa.int32()),
    }
)
_CLASS_STATS_DDL = (
    "host string, role long, arrangement long, n_pages long, share double"
)
_CLASS_STATS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "role": pa.int64(),
        "arrangement": pa.int64(),
        "n_pages": pa.int64(),
        "share": pa.float64(),
    }
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for template inference and article detection.

    An equivalence class is frequent if it occurs on at least `min_pages` pages and `min_page_share` of its host's
    pages. It is valid if its order and nesting match on at least `min_agreement` of those. The innermost container
    with at least `article_share` of the slot text locates the article, which is then expanded to related text.
    """

    min_pages: int = 4
    min_page_share: float = 0.3
    min_agreement: float = 0.9
    article_share: float = 2 / 3


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from each row's full `html`.

    Character references are decoded, whitespace is collapsed to single spaces, and blocks are joined with a space.
    Null or empty HTML yields empty text. Pages with no URL, or whose host has too few pages to infer a template, fall
    back to their own markup. Duplicate rows and rows with a null ID each produce a result. Other columns are ignored.
    """
    host = F.nullif(F.regexp_extract("url", _HOST_PATTERN, 1), F.lit("")).alias("host")
    with_host = pages.select(F.col("page_id").cast("long"), "url", "html", host)

    def extract(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(batch["html"].to_pylist(), _iter_host_maps(batch, "template"))
            texts = pa.array(
                [
                    _extract_page_text(read_page(html or ""), template, settings)
                    for html, template in rows
                ]
            )
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    with_templates = attach(with_host, infer_templates(with_host, settings), ["host"])
    return map_slices(
        with_templates, extract, "page_id long, url string, text string", "html"
    )


def infer_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Infer a template per `host` from `html`, as a map from each token to the mean share of text it encloses."""
    outline = apply_text_udf(
        pages.sparkSession, _parse_outlines, _OUTLINE_DDL, "html"
    ).alias("outline")
    with Folder.temporary(pages.sparkSession) as folder:
        outlines = pages.filter("host IS NOT NULL").select("host", outline)
        outlines = stage(
            outlines.selectExpr(
                "host", "monotonically_increasing_id() AS page", "outline.*"
            ),
            folder,
        )
        with_classes = attach(
            outlines, _find_frequent_classes(outlines, settings), ["host"], "inner"
        )
        return checkpoint(
            with_classes.drop("page", "occurrences")
            .mapInArrow(_aggregate_class_stats, _CLASS_STATS_DDL)
            .groupBy("host", "role", "arrangement")
            .agg(*aliased_exprs(n_pages="sum(n_pages)", share="sum(share)"))
            .groupBy("host", "role")
            .agg(
                *aliased_exprs(
                    agreement="max(IF(arrangement IS NULL, 0, n_pages)) / sum(n_pages)",
                    mean_share="round(sum(share) / sum(n_pages), 9)",
                )
            )
            .filter(F.col("agreement") >= settings.min_agreement)
            .groupBy("host")
            .agg(
                *aliased_exprs(
                    template="map_from_entries(collect_list(struct(role, mean_share)))"
                )
            )
        )


def _find_frequent_classes(
    outlines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return a map from token to class ID for each host, with IDs assigned by descending support, then size.

    A host has at most 1 / `min_page_share` times as many frequent tokens as its average page has tokens. Classes
    without markup are dropped because they are passages quoted across pages, not part of the template.
    """
    frequent_tokens = (
        outlines.selectExpr(
            "host",
            "page",
            "inline(arrays_zip(roles, kinds, occurrences)) AS (role, kind, n)",
        )
        .filter("n > 0")
        .groupBy("host", "role", "kind")
        .agg(*aliased_exprs(vector="bit_xor(xxhash64(page, n))", support="count(*)"))
        .filter(F.col("support") >= settings.min_pages)
    )
    page_counts = outlines.groupBy("host").agg(*aliased_exprs(n_pages="count(*)"))
    return (
        attach(
            frequent_tokens,
            page_counts,
            ["host"],
            "inner",
            where=f"support >= {settings.min_page_share} * n_pages",
        )
        .groupBy("host", "vector", "support")
        .agg(
            *aliased_exprs(
                roles="collect_list(role)", has_markup=f"any(kind <> {TEXT})"
            )
        )
        .filter("has_markup")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY host ORDER BY support DESC, size(roles) DESC, array_min(roles)) AS id",
        )
        .groupBy("host")
        .agg(
            *aliased_exprs(
                classes="map_from_entries(flatten(collect_list(transform(roles, role -> struct(role, id)))))"
            )
        )
    )


def _parse_outlines(sources: pa.Array) -> pa.Array:
    """Parse HTML into page outlines without text. Each token's count is stored at its first occurrence."""
    outlines = []
    for page in map(read_page, sources.to_pylist()):
        counts = Counter(page.roles)
        outlines.append(
            (
                page.roles,
                page.kinds,
                page.weights,
                [counts.pop(role, 0) for role in page.roles],
            )
        )
    return pa.array(outlines, _OUTLINE_TYPE)


def _iter_host_maps(batch: pa.RecordBatch, column: str) -> Iterator[dict]:
    """Yield each row's map column as a dict, caching the conversion per host."""
    maps_by_host = {}
    for row, host in enumerate(batch["host"].to_pylist()):
        if host not in maps_by_host:
            maps_by_host[host] = dict(batch[column][row].as_py() or ())
        yield maps_by_host[host]


def _aggregate_class_stats(batches: Batches) -> Batches:
    """Count pages and sum enclosed text shares by host, token and class arrangement within each batch."""
    for batch in batches:
        n_pages, total_share = Counter(), Counter()
        for row, (host, classes) in enumerate(
            zip(batch["host"].to_pylist(), _iter_host_maps(batch, "classes"))
        ):
            roles, kinds, weights = (
                batch[name][row].values.to_numpy().tolist()
                for name in _OUTLINE_TYPE.names[:3]
            )
            arrangements = _hash_arrangements(roles, classes)
            shares = _compute_enclosed_shares(
                roles, kinds, _compute_slot_weights(roles, weights, classes)
            )
            for role in classes.keys() & roles:
                key = host, role, arrangements[classes[role]]
                n_pages[key] += 1
                total_share[key] += shares.get(role, 0.0)
        rows = [(*key, n, total_share[key]) for key, n in n_pages.items()]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_CLASS_STATS_SCHEMA))
        )


def _hash_arrangements(
    roles: Sequence[int], classes: dict[int, int]
) -> dict[int, int | None]:
    """Hash each class's token order on a page. Classes with inconsistent order or invalid nesting map to None."""
    class_roles = [role for role in roles if role in classes]
    sequences = defaultdict(list)
    for role in class_roles:
        sequences[classes[role]].append(role)
    orders = {}
    for class_id, sequence in sequences.items():
        order = list(dict.fromkeys(sequence))
        if sequence == order * (len(sequence) // len(order)):
            orders[class_id] = order

    # A class that opens between two tokens of another must also close there. Otherwise, drop the lower-ranked class.
    open_classes = []
    for role in class_roles:
        class_id = classes[role]
        if class_id in orders and role == orders[class_id][0]:
            open_classes.append(class_id)
        while class_id in orders and open_classes[-1] != class_id:
            lower_ranked_id = max(class_id, open_classes[-1])
            open_classes.remove(lower_ranked_id)
            del orders[lower_ranked_id]
        if class_id in orders and role == orders[class_id][-1]:
            open_classes.pop()
    return {
        class_id: hash(tuple(orders[class_id])) if class_id in orders else None
        for class_id in sequences
    }


def _compute_slot_weights(
    roles: Sequence[int], weights: list[int], template: Container[int]
) -> list[int]:
    """Zero the weights of template tokens, unless no weight would remain (e.g. when all pages are duplicates)."""
    slot_weights = [
        0 if role in template else weight for role, weight in zip(roles, weights)
    ]
    return slot_weights if any(slot_weights) else weights


def _compute_enclosed_shares(
    roles: Sequence[int], kinds: Sequence[int], weights: Sequence[int]
) -> dict[int, float]:
    """Map each element role to the largest share of page weight enclosed by a single element with that role."""
    total_weight = sum(weights) or 1
    shares = {}
    start_weights = []
    for role, kind, cumulative_weight in zip(roles, kinds, accumulate(weights)):
        if kind == OPEN:
            start_weights.append(cumulative_weight)
        elif kind == CLOSE:
            shares[role - 1] = max(
                shares.get(role - 1, 0.0),
                (cumulative_weight - start_weights.pop()) / total_weight,
            )
    return shares


def _extract_page_text(
    page: Page, template: dict[int, float], settings: TemplateSettings
) -> str:
    weights = _compute_slot_weights(page.roles, page.weights, template)
    shares = _compute_enclosed_shares(page.roles, page.kinds, weights) | template
    article = _find_article_container(page, shares, settings.article_share)
    headings = (
        element.start + 1
        for element in page.elements
        if element.name == "h1" and element.end < article.end
    )
    headline = max((pos for pos in headings if pos in page.texts), default=None)
    if article.name != "article":
        article = _expand_to_article(
            page, article, headline if headline and weights[headline] else None, weights
        )
    positions = {pos for pos in range(article.start, article.end) if weights[pos]}

    # Include the headline even if it is in a separate header or just above the article body's container.
    if (
        headline
        and page.roles[headline] not in template
        and (weights[headline] or headline > article.start)
    ):
        positions.add(headline)
    return " ".join(page.texts[pos] for pos in sorted(positions))


def _expand_to_article(
    page: Page, container: Element, headline: int | None, weights: Sequence[int]
) -> Element:
    """Expand the main text container to the element that encloses the whole article.

    Return the innermost element that also contains the headline, or an ancestor of it that is a `main` or `article`
    element or has text outside its child containers.
    """
    ancestors = [
        elem
        for elem in page.elements
        if elem.start <= container.start and elem.end >= container.end
    ]
    with_direct_text = set()
    container_stack = [page.elements[0]]
    containers_by_start = {
        elem.start: elem for elem in page.elements if elem.name in _CONTAINER_TAGS
    }
    for pos, weight in enumerate(weights):
        if pos in containers_by_start:
            container_stack.append(containers_by_start[pos])
        elif pos == container_stack[-1].end:
            container_stack.pop()
        elif weight:
            with_direct_text.add(container_stack[-1].start)
    with_headline = [
        elem for elem in ancestors if headline is None or elem.start < headline
    ]
    candidates = (
        elem
        for elem in with_headline
        if elem.name in ("main", "article") or elem.start in with_direct_text
    )
    return next(candidates, with_headline[-1])


def _find_article_container(
    page: Page, shares: dict[int, float], article_share: float
) -> Element:
    """Find the innermost container with a unique role and at least `article_share` of the text.

    An `article` element needs only half that share and takes precedence over its descendants.
    """
    role_counts = Counter(elem.role for elem in page.elements)
    containers = [
        elem
        for elem in page.elements
        if elem.name in _CONTAINER_TAGS and role_counts[elem.role] == 1
    ]
    articles = [
        elem
        for elem in containers
        if elem.name == "article" and shares[elem.role] >= article_share / 2
    ]
    return (
        articles[:1]
        or [elem for elem in containers if shares[elem.role] >= article_share]
        or page.elements[:1]
    )[-1]
