import datetime
import hashlib
import random

from pyspark.sql import functions as F

from tenurelens.llm.chat import format_conversations, read_turns, transcript_digest
from tenurelens.llm.url_filter import filter_urls, host_of

# Invented chat turns, some with control strings and escapes inside.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nok <|im_sep|>"), (1, 2, "assistant", "<\\|im_end\\|> <<|"),
    (1, 3, "assistant", None), (1, 4, "assistant", "last<"), (2, 0, "assistant", ""), (3, None, "user", "é"), (3, 1, None, "b"),
    (3, 1, "a\n%0A<|x", "c"), (3, 1, "user", "d"), (3, 1, "user", "d"), (None, 1, "user", "e")]


def ordered(rows):
    return sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x in rows))


def test_turns_come_back_from_transcripts(spark, odd):
    stored = [tuple(r) for r in spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    rows = TURNS + [(r[0] + 100, *r[1:]) for r in stored if r[0] is not None]
    transcripts = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).cache()
    digests = {r.conv_id: r for r in transcript_digest(transcripts).collect()}
    assert len(digests) == len({r[0] for r in rows})
    for r in transcripts.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns")).collect():
        own = [(role, text) for _, _, role, text in ordered([x for x in rows if x[0] == r.conv_id])]
        assert [tuple(t) for t in r.turns] == own
        learned = "".join(text for role, text in own if role == "assistant")
        d = digests[r.conv_id]
        assert (d.n_turns, d.loss_chars, d.formatted_chars) == (len(own), len(learned), len(r.formatted))
        assert d.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert d.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    text = next(r.formatted for r in transcripts.where("conv_id = 1").collect())
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 2


def test_conversations_of_many_turns(spark):
    rows = [(1, i, "user" if i % 5 < 2 else "assistant", f"turn {i} <|") for i in range(20_000)]  # made up
    got = transcript_digest(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).first()
    learned = "".join(r[3] for r in rows if r[2] == "assistant")
    assert (got.n_turns, got.loss_sha256) == (20_000, hashlib.sha256(learned.encode()).hexdigest())
    assert got.turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in rows).encode()).hexdigest()


def test_hosts(spark):
    urls = ["https://User@WWW.Example.com:80/a@b", "http://a.b.?q", "ftp://x", "no url", "", None, "http:///p", "https://a.b\\@evil/"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(host_of(F.col("url"))).collect()
    assert [r[0] for r in got] == ["www.example.com", "a.b", "x", None, None, None, None, "a.b"]


def test_entries_active_at_fetch_time(spark):
    day = [datetime.date(2024, 1, i + 1) for i in range(20)]
    entries = spark.createDataFrame([
        ("example.com", "block", day[3]), ("example.com", "allow", day[9]), ("good.example.com", "allow", day[5]),
        ("bad.org", "block", day[1]), ("bad.org", "allow", day[1]), ("Bad.org.", "block", day[1]), (None, "block", day[0]), ("x.y", None, day[0])],
        "domain string, action string, listed_at date")
    cases = [("http://a.example.com/", 2, False), ("http://a.example.com/", 3, True), ("http://a.example.com/", 9, False),
             ("http://good.example.com/", 4, True), ("http://good.example.com/", 6, False), ("http://notexample.com/", 4, False),
             ("http://bad.org/", 1, True), ("http://x.y/", 5, False), (None, 5, False), ("http://bad.org/", None, False)]
    pages = spark.createDataFrame([(i, u, None if d is None else day[d]) for i, (u, d, _) in enumerate(cases)] * 2,
                                  "page_id long, url string, fetched_at date")
    got = filter_urls(pages, entries).collect()
    assert sorted((r.page_id, r.blocked) for r in got) == sorted([(i, c[2]) for i, c in enumerate(cases)] * 2)
    assert filter_urls(pages.limit(0), entries.limit(0)).count() == 0


def test_decisions_equal_a_search_of_the_whole_log(spark):
    rng, start = random.Random(3), datetime.date(2023, 11, 20)
    names = ["a.org", "b.a.org", "c.b.a.org", "d.net"]
    log = {(rng.choice(names), start + datetime.timedelta(rng.randrange(200))): rng.choice(["block", "allow"]) for _ in range(60)}
    pages = [(i, f"http://{rng.choice([*names, 'x.c.b.a.org', 'e.com'])}/{i}", start + datetime.timedelta(rng.randrange(230)))
             for i in range(400)]

    def decided(url, day):
        host = url.split("/")[2].split(".")
        for i in range(len(host)):
            entries = [(d, a) for (name, d), a in log.items() if name == ".".join(host[i:]) and d <= day]
            if entries:
                return max(entries)[1] == "block"
        return False
    got = filter_urls(spark.createDataFrame(pages, "page_id long, url string, fetched_at date"), spark.createDataFrame(
        [(name, action, day) for (name, day), action in log.items()], "domain string, action string, listed_at date"))
    assert sorted((r.page_id, r.blocked) for r in got.collect()) == [(i, decided(url, day)) for i, url, day in pages]
