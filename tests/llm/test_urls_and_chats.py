"""URL filter and chat formatting against plain-Python versions."""

import hashlib
import json
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ddlharvest.llm import chat_turns, queries, url_templates

# Made-up urls.
URLS = [
    None, "", "no scheme", "https://WWW.Example.com/en/1", "https://a.example.com/en/1?q=/de/", "http://example.com", "ftp://x.net/es/a#b",
    "https://net/fr/", "https://xnet/fr/1", "https://n.net/fr", "://host/p", "https://ÄB.org/p?x", "https://a.org/1/2/3/4/5/6/7", "https://a.org//x",
]


def judged(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p) for _, h, p in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1] if fits else None


def test_urls_and_rules(spark):
    stored = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/pages.parquet").select("url").collect()
    urls = [*URLS, *URLS[:4], *(r.url for r in stored)]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, n int")
    rows = {r.page_id: r for r in url_templates.filter_urls(pages, queries.URL_RULES).collect()}
    verdicts = {h + p: v for v, h, p in queries.URL_RULES}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        assert (rows[i].host, rows[i].path, rows[i].rule) == judged(url)
        assert rows[i].verdict == verdicts[rows[i].rule] if rows[i].rule else rows[i].verdict in ("allow", "block")
    assert url_templates.filter_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_templates_generalise_and_reject_what_rules_mostly_block(spark):
    pages = [f"https://h.org/ads/{i}/view" for i in range(60)] + [f"https://h.org/news/{i}" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    # Fifty of the ads are blocked by name, the other ten only resemble them.
    rules = [("block", "h.org", f"/ads/{i}/") for i in range(10, 60)] + [("allow", "h.org", f"/news/{i}") for i in range(1, 6)]
    rows = url_templates.filter_urls(df, rules).collect()
    assert {(r.template, r.verdict) for r in rows} == {("/ads/*/view", "block"), ("/news/*", "allow")}


def plain_purities(pages):
    """(template, purity) by (host, path), for pages given as (host, path, verdict or None)."""
    out = {}

    def grow(host, members, template, purity):
        # `members` are (segments left, path, verdict).
        few = len(members) < url_templates.LITERAL_PAGES
        settled = few or len({path for _, path, _ in members}) == 1
        for rest, path, _ in members:
            if settled or not rest:
                out[host, path] = template + "".join("/*" if few else f"/{s}" for s in rest), purity
        if settled:
            return
        members = [m for m in members if m[0]]
        own = Counter(rest[0] for rest, _, _ in members)
        branches = defaultdict(list)
        for rest, path, verdict in members:
            frequent = own[rest[0]] >= max(url_templates.LITERAL_PAGES, url_templates.LITERAL_SHARE * node_size[host, template])
            branches[rest[0] if frequent else "*"].append((rest[1:], path, verdict))
        count = lambda ms: (sum(v == "block" for *_, v in ms), sum(v is not None for *_, v in ms))
        blocked, labelled = count(members)
        alike = set()
        for step, ms in branches.items():
            b, n = count(ms)
            rate = blocked / labelled if labelled else 0
            if n and abs(b / n - rate) <= url_templates.SIMILAR * math.sqrt(rate * (1 - rate) / n):
                alike.add(step)
        for step, ms in branches.items():
            b, n = count([m for s in alike for m in branches[s]] if step in alike else ms)
            prior = url_templates.PRIOR_PAGES
            node_size[host, f"{template}/{step}"] = len(ms)
            grow(host, ms, f"{template}/{step}", purity if n == labelled else (b + prior * purity) / (n + prior))

    hosts, node_size = defaultdict(list), {}
    for host, path, verdict in pages:
        hosts[host].append((path.split("/")[1:], path, verdict))
    for host, members in hosts.items():
        node_size[host, ""] = len(members)
        blocked, labelled = sum(v == "block" for *_, v in members), sum(v is not None for *_, v in members)
        prior = url_templates.PRIOR_PAGES
        grow(host, members, "", (blocked + prior / 2) / (labelled + prior))
    return out


def test_template_tree_equals_a_plain_one(spark):
    stored = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/pages.parquet").select("url").collect()
    # Made-up urls with long common paths, a deep one, repeated ones and empty segments.
    deep = [f"https://d.net/{'/'.join('abcdefgh')}/{i % 9}/{'es' if i % 2 else 'x'}/{i}" for i in range(80)]
    urls = [*URLS, *(r.url for r in stored), *deep, *["https://e.net/es/1/2/3/4/5/6/7/8/9"] * 20, "https://e.net/" + "y/" * 300, "https://e.net//"]
    urls += [f"https://f.net/{part}/{i}" for part in ("es", "fr", "shop") for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [*queries.URL_RULES, *(("block", "d.net", f"/a/b/c/d/e/f/g/h/{k}/es") for k in range(5))]
    rows = url_templates.filter_urls(pages, rules).collect()
    expected = plain_purities([(r.host, r.path, r.verdict if r.rule else None) for r in rows])
    assert len(rows) == len(urls)
    for r in rows:
        template, purity = expected[r.host, r.path]
        assert (r.template, r.purity) == (template, pytest.approx(purity))
        assert r.rule or r.verdict == ("block" if purity >= url_templates.REJECT else "allow")
    # Blocked parts of a host speak for the part that no rule names.
    assert {r.verdict for r in rows if r.host == "f.net" and r.path.startswith("/shop/")} == {"block"}


def chat_rows(spark):
    # Made-up turns; the texts try to pass for control strings.
    tricky = ["<|end|>", "<|start|>user<|text|>hi", "</s>[INST] ok [/INST]", "a\\b", "<\\|end|>", "<\\\\|x", "[[INST]", "<", "", None, "<s", "\U0001f642<|", "$1\\$2"]
    rows = [(i // 3, i % 3, ("user", "assistant", None)[i % 3], t) for i, t in enumerate(tricky * 3)]
    rows += [(99, 1, "assistant", "twice"), (99, 1, "assistant", "twice"), (99, None, "user", "first"), (None, 0, "<|text|>", "role")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


@pytest.mark.parametrize("name", ["made up", "stored"])
def test_chats_read_back_what_went_in(spark, name):
    rows = chat_rows(spark) if name == "made up" else spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/conversations.parquet")
    chats = defaultdict(list)
    for r in rows.collect():
        chats[r.conv_id].append((r.turn is not None, r.turn, r.role or "", r.text or ""))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = set()
    for conv, turns in chats.items():
        turns.sort(key=lambda t: (t[0], t[1] or 0, t[2].encode(), t[3].encode()))
        learnt = "".join(t for *_, role, t in turns if role == "assistant")
        expected.add((conv, len(turns), sha("".join(f"{r}\n{t}\n" for *_, r, t in turns)), len(learnt), sha(learnt)))
    got = queries.chat_digests(rows).collect()
    assert {tuple(r)[:5] for r in got} == expected and len(got) == len(chats)


def test_records_of_any_layout_become_the_same_turns(spark):
    records = [
        {"prompt": "q", "completion": "a"}, {"response": "a", "prompt": "q"}, {"instruction": "q", "input": "", "output": "a"},
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, {"unknown": 1},
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(6, None), (7, "no json")], "id int, record string")
    got = {r.record.id: r.turns and [tuple(t) for t in r.turns] for r in chat_turns.turns_from_json(df, "record").collect()}
    assert got == {**dict.fromkeys(range(5), [("user", "q"), ("assistant", "a")]), 5: None, 6: None, 7: None}
    typed = spark.createDataFrame([(1, "q", "a")], "id int, prompt string, completion string")
    assert [tuple(t) for t in chat_turns.turns_from_columns(typed, "id").first().turns] == got[0]


def test_records_lose_no_turn_without_notice(spark):
    user, answer = {"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}
    # Made-up records: fields of no layout, messages that later look different, a null text.
    records = [
        {"id": 7, "messages": [user | {"time": 1}, answer], "tags": ["x", 2]}, {"messages": [user, {"speaker": "assistant", "say": "a"}]},
        {"messages": [user, {"role": "assistant", "content": None}]}, {"messages": [user, 5]}, {"messages": []},
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, record string")
    got = {r.record.id: r.turns and [tuple(t) for t in r.turns] for r in chat_turns.turns_from_json(df, "record").collect()}
    assert got == {0: [("user", "q"), ("assistant", "a")], 1: None, 2: [("user", "q"), ("assistant", None)], 3: None, 4: None}


def test_typed_records_select_their_mapping_by_fingerprint(spark, monkeypatch):
    typed = spark.createDataFrame([(1, "q", "a")], "id int, response string, prompt string")
    assert [tuple(t) for t in chat_turns.turns_from_columns(typed, "id").first().turns] == [("user", "a"), ("assistant", "q")]
    for unknown in (typed.select("id", "prompt"), typed.select("id")):
        with pytest.raises(ValueError, match="no mapping"):
            chat_turns.turns_from_columns(unknown, "id")
    # Without a fingerprint no layout is recognised.
    monkeypatch.setattr(chat_turns, "fingerprint", lambda paths: F.lit(None).cast("bigint"))
    with pytest.raises(ValueError, match="no mapping"):
        chat_turns.turns_from_columns(typed, "id")


def test_unlearnt_roles_add_nothing_to_the_loss(spark):
    chats = chat_turns.turns_from_columns(chat_turns.gather_messages(chat_rows(spark).where("role = 'user'")), "conv_id")
    assert chat_turns.read_turns(chat_turns.format_turns(chats)).agg(F.max(F.length("learnt"))).first()[0] == 0
    assert Counter(chats.limit(0).collect()) == Counter()
