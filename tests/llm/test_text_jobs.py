"""Text operators against plain-Python versions, on small rows made up for the tests."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sparkyard.llm import repeated_passages
from sparkyard.llm.chat import conversation_digests, format_conversations, read_conversations, text_part
from sparkyard.llm.contamination import contaminated_documents
from sparkyard.llm.mixing import mix_sources, take_mix
from sparkyard.llm.personal_data import find_personal_data
from sparkyard.llm.quality import fit_quality
from sparkyard.llm.repeated_lines import drop_repeated_lines


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("large", [5000, 0])
def test_repeated_passages(spark, monkeypatch, large):
    monkeypatch.setattr(repeated_passages, "LARGE_BUCKET", large)
    draw = random.Random(1)
    some = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    shared, license_line = some(260), some(205)
    texts = [None, "", "short", "z" * 900, shared + some(50) + shared, some(300) + shared[30:] + some(90),
             *(some(80) + license_line + some(80) for _ in range(5)), some(400), some(199)]
    texts += [texts[-2]]
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(x[i:i + 200] for x in raw for i in range(len(x) - 199))
    want = []
    for n, x in enumerate(raw):
        gone = {j for i in range(len(x) - 199) if seen[x[i:i + 200]] > 1 for j in range(i, i + 200)}
        want.append((n, len(x), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(x) if j not in gone)))
    found = repeated_passages.remove_repeated_passages(docs(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in found] == want


def test_repeated_lines(spark):
    long = "A line of more than twenty signs"
    rows = [(1, f"{long}\nx\n  {long.upper()}\t"), (2, f"y\n{long}\n" + "\n".join(["z"] * 200) + f"\n{long}"),
            (3, f"{long}\n{long}"), (None, long), (4, None), (5, ""), (6, "short\nshort"), (6, "short\nshort")]
    found = drop_repeated_lines(docs(spark, rows)).collect()
    kept = {(1, 3, 2, "x"), (2, 203, 2, "y\n" + "\n".join(["z"] * 200)), (3, 2, 0, f"{long}\n{long}"), (None, 1, 1, ""),
            (4, 1, 0, ""), (5, 1, 0, ""), (6, 2, 0, "short\nshort")}
    assert {tuple(r) for r in found} == kept and len(found) == len(rows)


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 9), draw.choice(["a", "a", "a", "b", None])) for i in range(900)] + [(9999, None, "empty")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    found = mix_sources(table).join(table.select("doc_id", "source").distinct(), "doc_id").toPandas()
    total = found["size"].sum()
    by = found.assign(taken=found["size"] * found["repeats"]).groupby("source", dropna=False).agg(
        {"size": "sum", "target": "max", "taken": "sum"})
    assert abs(by["target"].sum() - total) < 1e-6 and (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert (abs(by["taken"] - by["target"]) <= 27).all() and found["repeats"].between(0, 3).all()
    assert take_mix(table).count() == found["repeats"].sum() and take_mix(table).columns == table.columns
    assert mix_sources(table.limit(0)).count() == 0


def test_personal_data(spark):
    text = "é😀 mail a.b@c.de.f, ip 1.2.3.4 or 1.2.3.999; 4111 1111 1111 1111 +1 (555) 555-1234 5"
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, "x" * 100_000 + "@b.c"), (4, "9" * 50_000)]
    found = find_personal_data(docs(spark, rows)).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found}
    places = [("email", "a.b@c.de.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-1234 5")]
    assert spans == {1: [(k, text.index(m), text.index(m) + len(m)) for k, m in places], 2: [], 3: [],
                     None: [("email", 0, 100_004)], 4: []}
    assert len(found) == len(rows)


def test_personal_data_at_text_ends_and_beside_values(spark):
    # Addresses and keys are made up for the test.
    rows = [(i, f"contact: user{i}@mail.example thanks") for i in range(40)]
    rows += [(100, "contact: Xk29fj"), (101, "Please contact: Qz81hh 77 times"), (102, "room 12"), (103, "12"), (104, "contact: Ab12 again")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs(spark, rows)).collect()}
    assert {i: found[i] for i in range(100, 105)} == {100: [("other", 9, 15)], 101: [("other", 16, 22)], 102: [], 103: [], 104: []}


def test_chats_read_back(spark):
    said = "\\### assistant: </turn>\n \\\\ <image> ok"
    rows = [(1, 2, "assistant", said), (1, 1, "us:er\\", said), (2, 1, None, None), (None, 1, "assistant", "x"), (1, 3, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", text_part("text"))
    found = {r.conv_id: r for r in read_conversations(format_conversations(turns)).collect()}
    assert [tuple(t) for t in found[1].turns] == [("us:er\\", said), ("assistant", said), ("assistant", "y")]
    assert found[1].loss_text == said + "y" and found[None].loss_text == "x" and [tuple(t) for t in found[2].turns] == [("", "")]
    assert conversation_digests(format_conversations(turns)).where("conv_id = 1").first().loss_sha256 == hashlib.sha256(
        (said + "y").encode()).hexdigest()


def test_control_string_over_two_parts(spark):
    parts = "transform(array('a <', '/turn>\n### x: y'), t -> struct('text' type, t text, null ref, 0 tokens))"
    row = read_conversations(format_conversations(spark.sql(f"select 1L conv_id, 0L turn, 'user' role, {parts} parts"))).first()
    assert [tuple(t) for t in row.turns] == [("user", "a </turn>\n### x: y")]


def test_chat_attachments(spark):
    parts = "array(struct('text' type, 'see <' text, null ref, 0 tokens), struct('image' type, null text, 'a.png' ref, 576 tokens))"
    row = format_conversations(spark.sql(f"select 1L conv_id, 0L turn, 'user' role, {parts} parts")).first()
    assert "".join(s.text for s in row.segments) == "### user: see <<image></turn>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 576)] and row.attachment_tokens == 576


def test_contamination(spark):
    question = "If Anna buys 12 apples and then gives Anna's friend 3 kg of pears, how many apples does Anna have left in the end"
    other = question.replace("Anna", "Boris").replace("12", "45").replace("kg", "pounds")
    clean = " ".join(re.findall(r"\w+", question)[::-1])
    items = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    rows = [(1, f"Well. {question}? Yes"), (2, f"Well. {other}"), (3, clean), (4, None), (5, ""), (None, question), (1, question)]
    found = contaminated_documents(docs(spark, rows), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]
    assert contaminated_documents(docs(spark, rows), items.limit(0)).count() == 0


def test_contamination_by_a_question_and_its_variants(spark):
    question = "If Anna buys 12 apples and then gives Anna's friend 3 kg of pears, how many apples does Anna have left in the end"
    variant = question.replace("Anna", "Boris").replace("12", "45").replace("kg", "pounds").replace("3 ", "8 ")
    drill = " ".join(f"and now add the number {n} to the sum of all the others" for n in (4, 7, 9))
    items = spark.createDataFrame([(1, question), (2, drill)], "item_id long, text string")
    rows = [(1, f"{question}. {variant}."), (2, drill), (3, f"{variant}. {variant.replace('Boris', 'Carla').replace('45', '5')}.")]
    found = contaminated_documents(docs(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 1)]


def test_contamination_by_texts_of_numbers_and_names(spark):
    table = "Convert 12 km 7 Miles, 30 kg 9 Pounds, 4 hours 55 minutes, 8 Liters 3 Gallons and 6 feet 2 inches"
    nouns = "Wann hat der Bäcker im Dorf das Brot, die Brezel und den Kuchen in Öl, Übermaß und Zucker an Kinder verkauft"
    items = spark.createDataFrame([(1, table), (2, nouns)], "item_id long, text string")
    rows = [(1, f"Well. {table}. Yes"), (2, f"so: {nouns.lower()}, ja"), (3, table.replace("1", "5").replace("3", "6").replace("8", "9"))]
    found = contaminated_documents(docs(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2)]


def test_contamination_by_short_questions(spark):
    items = spark.createDataFrame([(1, "Who wrote the novel Emma?"), (2, "What is 7 times 8?")], "item_id long, text string")
    rows = [(1, "Here is one for the next round of our quiz: who wrote the novel Emma? Send your answers by post."),
            (2, "Here is one for the next round of our quiz: what is 7 times 9? Send your answers by post."), (3, "What is 7 times 8")]
    found = contaminated_documents(docs(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 2)]


def test_quality_on_unseen_texts(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    rows = [(i, " ".join(word() + ("$$$" if i % 3 == 0 else "") for _ in range(40))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    table = docs(spark, [*rows, (601, None), (602, "")])
    scores = {r.doc_id: r.score for r in fit_quality(table, labels).add_score(table).collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(400, 600)) and 0 <= scores[601] == scores[602] <= 1
    flat = fit_quality(table, labels.limit(0)).add_score(table).select("score").distinct().collect()
    assert [r.score for r in flat] == [0.5]
