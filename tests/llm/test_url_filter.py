import random
import re

import pyarrow as pa

from classmill.llm.url_filter import apply_url_rules
from tests.llm.corpus import sort_rows, collect_sorted_tuples, add_conflicting_columns
from tests.support import create_df

# All URLs and rules here are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "HTTP://WWW.Example.ORG/ES/",
    "http://example.org?next=/es/",
    "http://example.org#/es/",
    "http://example.org:8080/es/",
    "http://example.org./es/",
    "http://badexample.org/es/",
    "http://É.example.org/es/ñ\n?x=http://a.org/",
    "http://" + "a." * 3000 + "example.org/es/" + "x" * 100_000,
]


def reference_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + prefix), verdict, len(rule_host), rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "review", 0, None))
    return host, path, rule, verdict


def test_apply_url_rules_matches_brute_force(scattered):
    rng = random.Random(9)

    def random_host(max_labels):
        labels = rng.choices(
            ["a", "ab", "a-b", "example"], k=rng.randint(0, max_labels)
        )
        return ".".join([*labels, rng.choice(["org", "com"])])

    def random_path(max_length):
        return "/" + "".join(rng.choices("e1/", k=rng.randint(0, max_length)))

    rules = [
        (random_host(2), random_path(4) + "e", rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    rules += [
        ("example.org", "/es/", "block"),
        ("example.org", "/es/", "allow"),
        ("a.com", "", "block"),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *(f"https://{random_host(4)}{random_path(7)}" for _ in range(600)),
        *["http://m.example.org/es/1"] * 400,
    ]
    pages = [
        *enumerate(urls),
        (4, urls[4]),
        (4, urls[-1]),
        *[(None, urls[-1]), (None, None)] * 3,
    ]
    raw_rules = [
        *rules[:-1],
        ("A.COM", None, "block"),
        (None, "/", "block"),
        ("org", "/", None),
    ]
    result_df = apply_url_rules(
        add_conflicting_columns(
            create_df(scattered, ({"page_id": n, "url": url} for n, url in pages)),
            "host",
            "key",
            "page",
        ),
        scattered.createDataFrame(
            pa.table(
                list(map(list, zip(*raw_rules))), names=["host", "path", "verdict"]
            )
        ),
        default_verdict="review",
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (page_id, *reference_verdict(url, rules)) for page_id, url in pages
    )
