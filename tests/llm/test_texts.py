"""Chat formatting, shards, page text and the quality model."""

import random
import time

import pytest
from helpers import documents, prose
from pyspark.sql import functions as F

from wardlens.llm import language_model
from wardlens.llm.chat_format import CONTROL, format_conversations, read_back
from wardlens.llm.hash_shards import assign_shards, write_shards
from wardlens.llm.language_model import BITS, Model, count_grams, judge_quality
from wardlens.llm.page_text import add_page_text, visible_text


def test_conversations_read_back_exactly(spark):
    chosen = random.Random(1)  # made-up turns full of control strings and backslashes
    signs = [*CONTROL, "\\", "\\\\", "\n", " ", "<", "|", ">", "[", "a", "é", "🙂", "$1"]
    turns = [
        (c, t, chosen.choice(["user", "assistant", "system", None, "a<|im_sep|>b"]), chosen.choice(["".join(chosen.choices(signs, k=chosen.randint(0, 8))), None]))
        for c in range(150) for t in range(chosen.randint(1, 6))
    ]
    turns += [(500, None, "user", "x"), (500, 1, "user", "y"), (500, 1, "user", "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("place", F.lit(1))
    rows = {r.conv_id: r for r in format_conversations(table).collect()}
    for c, r in rows.items():
        own = sorted(((-1 if t is None else t), role or "", text or "") for k, t, role, text in turns if k == c)
        assert r.round_trip and [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in own]
        spans = [r.formatted[s.start : s.start + s.length] for s in r.loss_spans]
        assert len(spans) == sum(role == "assistant" for _, role, _ in own)
        for span, text in zip(spans, [text for _, role, text in own if role == "assistant"]):
            assert span == text or "\\" in span
    assert read_back(format_conversations(table)).count() == len(rows)
    assert format_conversations(table.where("conv_id < 0")).count() == 0


def test_plain_turns_stay_as_they_are(spark):
    row = format_conversations(spark.createDataFrame([(1, 0, "user", "a [b] \\")], "conv_id long, turn long, role string, text string")).first()
    assert row.formatted == "<|im_start|>user<|im_sep|>a [b] \\<|im_end|>"


def test_shards_fit_and_hold_every_row(spark, tmp_path):
    chosen = random.Random(8)
    rows = [(i, chosen.randrange(2000), "x") for i in range(1500)] + [(9000, 60_000, "x"), (9001, None, "x")] + [(77_777, 900, "x")] * 40
    table = spark.createDataFrame(rows, "id long, bytes long, shard string")
    shards = assign_shards(table, ["id"], F.col("bytes"), 20_000)
    found = shards.collect()
    assert sorted((r.id, r.bytes or 0) for r in found) == sorted((i, b or 0) for i, b, _ in rows)
    sizes, keys = {}, {}
    for r in found:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.row_bytes
        keys.setdefault(r.shard, set()).add(r.id)
    assert all(size <= 20_000 or len(keys[s]) == 1 for s, size in sizes.items())
    assert all(r.shard_bytes == sizes[r.shard] for r in found)
    assert len({len(s) for s in sizes}) > 1 and not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    write_shards(shards, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert {r.shard for r in assign_shards(table, ["id"], F.col("bytes"), 10**9).select("shard").distinct().collect()} == {""}
    assert assign_shards(table.where("id < 0"), ["id"], F.col("bytes"), 100).count() == 0


def test_page_layout():
    page = """<html><head><title>no</title><style>p{}</style></head><body hidden=""></body>
      <h1>Fish &amp; chips</h1><p>one  <b>two</b>
      three<p>four<br>five<!-- no --><div style="display: none"><p>no</div>
      <ol><li>a<li>b<ul><li>c</ul></ol>
      <table><tr><th>name<th>n<tr><td>eel<td>12<td>z<tr><td colspan=2>wide</table>
      <pre> x
  y</pre><script>if (a < b) "</p>"</script>end<span hidden>no</span> 1 < 2"""
    page = page.replace('<body hidden=""></body>', "<body>")
    assert visible_text(page).split("\n") == [
        "Fish & chips", "", "one two three", "", "four", "five", "", "1. a", "2. b", "  - c", "",
        "name  n", "eel   12  z", "wide", "", " x", "  y", "", "end 1 < 2",
    ]


@pytest.mark.parametrize("attributes", [
    'class="flex hidden md:block"', 'title="Top hidden gems"', 'style="overflow: hidden !important"', "data-hidden", "title='a style=display:none'",
    'style="backface-visibility: hidden"', 'style="display:none; display:block"', 'data-style="display:none"', "title=hidden",
])
def test_only_attributes_that_hide_do_so(attributes):
    assert visible_text(f"<div {attributes}>shown</div>") == "shown"


@pytest.mark.parametrize("attributes", [
    "hidden", "HIDDEN=''", 'class="a"hidden', 'style="color:red; DISPLAY : none"', "style=visibility:hidden", "style='display:none!important;display:block'", "id=x/ hidden",
])
def test_hidden_elements_are_left_out(attributes):
    assert visible_text(f"a<div {attributes}>no</div>b") == "ab"


@pytest.mark.parametrize("html", [
    "<span hidden>a<span>b</span>c</span>", "<i hidden>a<i>b<i>c</i></i>d</i>", "<textarea hidden>a</textarea>", "<xmp style='display:none'>a</xmp>",
    "<div hidden><span>a<div>b</span>c</div>d</div>", "<div hidden><b>a<div>b</b>c</div>d</div>", "<span hidden>" + "<font>" * 20 + "a</span>",
    "<span hidden>a<br>b<img src=x>c<wbr/></span>", "<noscript>a<div><span>b</noscript>", "<template><template>a</template>b</template>",
    "<div hidden><table><tr><td><span>a</td></tr></table>b<ul><li><u>c</ul>d</div>",
])
def test_all_inside_a_hidden_element_is_left_out(html):
    assert visible_text(f"<p>before {html}after</p>").split() == ["before", "after"]


def test_blocks_opened_in_a_hidden_element_outlast_it():
    text = visible_text("x<b hidden>a<ul><li>b</b>c</ul><b hidden><pre>d</b>e</pre>f")
    assert "".join(text.split()) == "xcef"


@pytest.mark.parametrize("quote", ['"', "'"])
def test_long_attribute_values_stay_in_their_tag(quote):
    long = "<b>no</b> " * 10_000
    assert visible_text(f"<p data-a={quote}{long}{quote} title='x>y'>one</p><img alt={quote}{long}{quote}>two").split() == ["one", "two"]


def test_stray_quotes_hide_no_text():
    assert visible_text("<p class=it's>don't</p> <a title=\"x y>one</a> <i b'>two's</i>").split() == ["don't", "one", "two's"]


@pytest.mark.parametrize("part", ['<a title="', "<a b='>' ", "<a", "<a b=\">\" c='", "<a ", "<!", "<a b=\">\"<", "</a x=\"'\" y='"])
def test_broken_pages_take_time_in_proportion(part):
    def seconds(count):
        start = time.process_time()
        visible_text(part * count + "\">'")
        return time.process_time() - start

    assert seconds(80_000) < 3


def table_of(rows):
    return "<table>" + "".join("<tr>" + "".join(f"<td>{cell}" for cell in row) for row in rows) + "</table>"


def test_columns_after_long_cells_are_aligned():
    long = " ".join(f"word{i}" for i in range(12))
    lines = visible_text(table_of([(long, "END"), ("short", "END")])).split("\n")
    assert [line.index("END") for line in lines] == [len(long) + 2] * 2


def test_very_long_cells_are_wrapped_in_their_column():
    words = [f"word{i}" for i in range(900)]
    text = visible_text(table_of([(" ".join(words), "END")] + [("short", "END")] * 300))
    lines = text.split("\n")
    assert {line.index("END") for line in lines if "END" in line} == {42} and max(map(len, lines)) == 45
    assert [w for w in text.split() if w.startswith("word")] == words and text.count("END") == 301


def test_tables_stay_in_proportion_to_their_text():
    rows = [["x " * 500 if a == b else "" for a in range(150)] for b in range(150)]
    text = visible_text(table_of(rows))
    assert text.count("x") == 75_000 and len(text) < 50 * 150 * 150 + 10 * 150_000


def test_odd_pages(spark):
    pages = [None, "", "<", "plain", "<p", "<table><td>a<table><tr><td>b</table>c</table>d", "</div></td></table>x", "<li>" * 3000 + "deep", '<a title="' * 300]
    rows = add_page_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()
    found = {r.page_id: r.text for r in rows}
    assert [found[i] for i in (0, 1, 2, 3, 6)] == ["", "", "<", "plain", "x"]
    assert "".join(found[5].split()) == "abcd" and found[7].endswith("deep")


def test_probabilities_sum_to_one(spark):
    counts = count_grams(documents(spark, [prose(i, 60) for i in range(20)] + ["", None]))
    context = counts.orderBy(F.desc("n"), "gram").first().gram >> BITS
    model = Model(counts)
    for start in (context, 77):  # a context that was seen, and one that wasn't
        after = spark.range(2**BITS).select((F.col("id") + F.lit(start << BITS)).alias("gram"))
        total, least = model.chances(after).agg(F.sum("chance"), F.min("chance")).first()
        assert abs(total - 1) < 1e-9 and least > 0


def test_each_length_of_grams_has_a_plan_of_its_own(spark):
    """One plan for all takes much of the driver's memory."""
    counts = count_grams(documents(spark, [prose(i, 60) for i in range(20)]))
    chances = Model(counts).chances(counts)
    assert chances._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 3


def test_rare_grams_cost_the_same_as_common_ones(spark, monkeypatch):
    table = documents(spark, [prose(i, 50) for i in range(30)] * 2)
    trusted = table.select("doc_id")
    whole = {r.doc_id: r.perplexity for r in judge_quality(table, trusted).collect()}
    monkeypatch.setattr(language_model, "COMMON", 20)
    joined = {r.doc_id: r.perplexity for r in judge_quality(table, trusted).collect()}
    assert len(whole) == 60 and all(abs(whole[k] / joined[k] - 1) < 1e-5 for k in whole)


def test_junk_goes_and_prose_stays(spark):
    good = [prose(i, 40 + i % 200).replace("1", "").replace("2", "") for i in range(400)]
    junk = ["BUY!! NOW!! " * 40, "#$% &&& " * 60, "zzzzqqqq " * 80]
    table = documents(spark, good + junk + [None, "", prose(3, 9000).replace("1", "").replace("2", "")])
    trusted = spark.range(0, 300).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id: r.kept for r in judge_quality(table, trusted).collect()}
    assert len(kept) == 406
    assert sum(kept[i] for i in range(300, 400)) >= 98  # not trained on
    assert not any(kept[400 + i] for i in range(3)) and all(kept[i] for i in (403, 404))
    assert all(r.kept for r in judge_quality(table, trusted.where("doc_id < 0")).collect())
    assert judge_quality(documents(spark, []), trusted).count() == 0
