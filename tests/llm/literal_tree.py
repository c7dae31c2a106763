"""In-memory reference implementation of the URL path template tree, built node by node with default settings."""

import re
from collections import defaultdict, namedtuple

from featureloom.llm.url_templates import LONG_ID_PATTERN

Page = namedtuple("Page", "page_id host path segments is_bad")


def _parse_page(page_id, url, is_bad):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    masked_path = re.sub("[0-9]+", "{n}", re.sub(LONG_ID_PATTERN, "{id}", path))
    return Page(
        page_id,
        host.encode().lower().decode(),
        path,
        [seg for seg in masked_path.split("/") if seg],
        is_bad,
    )


def _grouped(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _count_labels(*branches):
    labels = [
        page.is_bad for pages in branches for page in pages if page.is_bad is not None
    ]
    return sum(labels), len(labels)


def _names(children):
    """Map each child segment to its generalised name, omitting those that become a plain wildcard."""
    if len(children) == 1:
        return {name: name for name, pages in children.items() if len(pages) >= 5}
    branches = defaultdict(list)
    for name, pages in children.items():
        branches[name if len(pages) >= 5 and _count_labels(pages)[1] else None] += pages
    counts = {
        name: _count_labels(pages)
        for name, pages in branches.items()
        if _count_labels(pages)[1]
    }
    groups = []
    for _, bucket in sorted(
        _grouped(counts, lambda name: 20 * counts[name][0] // counts[name][1]).items()
    ):
        if groups:
            (bad, n), (prev_bad, prev_n) = (
                _count_labels(*map(branches.get, names))
                for names in (bucket, groups[-1])
            )
            pooled = (bad + prev_bad) / (n + prev_n)
            if (bad / n - prev_bad / prev_n) ** 2 <= 9 * pooled * (1 - pooled) * (
                len(bucket) / n + 1 / prev_n
            ):
                bucket = groups.pop() + bucket
        groups.append(bucket)
    named_groups = [
        (index, group)
        for index, group in enumerate(groups, 1)
        if len(groups) > 1 and None not in group
    ]
    return {
        name: name if len(group) == 1 else f"*#{index}"
        for index, group in named_groups
        for name in group
    }


def _iter_templates(pages, template="", depth=0):
    yield template, [page for page in pages if len(page.segments) == depth]
    descendants = [page for page in pages if len(page.segments) > depth]
    names = _names(_grouped(descendants, lambda page: page.segments[depth]))
    for name, child_pages in _grouped(
        descendants, lambda page: names.get(page.segments[depth], "*")
    ).items():
        yield from _iter_templates(child_pages, f"{template}/{name}", depth + 1)


def reference_verdicts(rows, rules=()):
    """Return (id, template, verdict) for each (id, URL, label) row, sorted by id."""
    pages = [_parse_page(*row) for row in rows]
    verdicts = []
    prior = min(_count_labels(pages)[0] / _count_labels(pages)[1], 0.5)
    for host, host_pages in _grouped(pages, lambda page: page.host).items():
        for template, template_pages in _iter_templates(host_pages):
            bad, n = _count_labels(template_pages)
            learned_verdict = (
                "block" if (bad + 2 * prior) / (n + 2) >= 0.75 else "allow"
            )
            for page in template_pages:
                matches = [
                    r
                    for r in rules
                    if f".{host}".endswith(f".{r.host}")
                    and page.path.startswith(r.path)
                ]
                rule = max(
                    matches, key=lambda rule: len(rule.host + rule.path), default=None
                )
                verdicts.append(
                    (page.page_id, template, rule.verdict if rule else learned_verdict)
                )
    return sorted(verdicts)
