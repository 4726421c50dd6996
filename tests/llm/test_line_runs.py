"""Deleted lines against a plain search for every repeated run."""

import random

from phi_lakehouse.llm import line_runs


def expected(docs, least):
    """Lines in a run of enough words that also starts at an earlier place.

    Lines without words are skipped, and go with a deleted line before them.
    """
    order = sorted({(k is None, k or 0, t) for k, t in docs if t is not None})
    texts = {(k, t): t.split("\n") for _, k, t in order}
    places, gone = {}, {}
    for doc in texts:
        places_of_lines = [i for i, line in enumerate(texts[doc]) if line.split()]
        lines = [texts[doc][i] for i in places_of_lines]
        next_line = [*places_of_lines[1:], len(texts[doc])]
        gone[doc] = set()
        for start in range(len(lines)):
            words = 0
            for end in range(start + 1, len(lines) + 1):
                words += len(lines[end - 1].split())
                run = tuple(lines[start:end])
                if words >= least:
                    if run in places:
                        gone[doc] |= set(range(places_of_lines[start] if start else 0, next_line[end - 1]))
                    else:
                        places[run] = (doc, start)
    for key, text in docs:
        if text is None:
            yield key, None
        else:
            doc = (key or 0, text)
            yield key, "\n".join(line for i, line in enumerate(texts[doc]) if i not in gone[doc])


def check(spark, docs, least):
    df = spark.createDataFrame(docs, "doc_id long, text string")
    # Documents of one key are ordered by a digest, so the tests give texts of their own keys.
    got = [(r["doc_id"], r["text"]) for r in line_runs.delete_repeated_lines(df, least).collect()]
    assert sorted(got, key=str) == sorted(expected(docs, least), key=str)


def test_deleted_lines_match_a_plain_search(spark):
    rng = random.Random(5)
    pool = ["a", "b c", "d e f", "", "g", "h i j k l m n", "é ü", " \t", "  o   p ", "q\tr\ts\r"]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 14)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, docs[5][1]), (102, docs[5][1]), (None, docs[7][1]), (103, "x\n" * 40)]
    check(spark, docs, 7)


def test_long_copy_and_single_long_line(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    long = "\n".join(f"line {i} of a text" for i in range(300))
    docs = [(1, f"own\n{passage}\nmine"), (2, f"other\n{passage}\nyours"), (3, long), (4, f"x\n{long}\ny"), (5, "own\nmine")]
    check(spark, docs, 50)


def test_clashing_columns_and_empty_table(spark):
    schema = "doc_id long, text string, at string, _doc int, _spans int, _places int, spans int, _deleted_lines int"
    docs = spark.createDataFrame([(1, "a b c", "x", 5, 6, 7, 8, 9)], schema)
    cut = line_runs.delete_repeated_lines(docs)
    assert cut.columns == docs.columns and cut.drop("_deleted_lines").collect() == docs.drop("_deleted_lines").collect()
    assert line_runs.delete_repeated_lines(docs.limit(0)).collect() == []


def test_white_space_is_no_word(spark):
    code = "\n".join(" " * 12 + f"call_{i}()" for i in range(5))
    row = "\t".join(f"cell{i}" for i in range(60))
    texts = [f"{own}\n\n{' ' * 49}end\n{code}\n{chr(10) * 60}{row}\n\n{own} last" for own in ("one", "two")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_runs.delete_repeated_lines(docs).collect()}
    assert got[0] == texts[0]
    assert line_runs.delete_repeated_lines(docs.selectExpr("doc_id", f"replace(text, '{row}', 'x') as text")).where("_deleted_lines > 0").count() == 0
    assert got[1] == "two\n\ntwo last"
    copy = spark.createDataFrame([(1, f"{row}\n"), (2, f"\n\n{row}\n\n")], "doc_id long, text string")
    assert [r["text"] for r in line_runs.delete_repeated_lines(copy).orderBy("doc_id").collect()] == [f"{row}\n", ""]


def test_plan_does_not_grow_with_the_longest_run(spark):
    def joins(lines, words):
        passage = "\n".join(" ".join(f"w{i}_{j}" for j in range(words)) for i in range(lines))
        docs = spark.createDataFrame([(1, passage), (2, f"own\n{passage}")], "doc_id long, text string")
        runs = line_runs.repeated_runs(docs)
        assert runs.count() == 1
        return runs._jdf.queryExecution().optimizedPlan().toString().count("Join")

    assert joins(60, 1) == joins(1, 60)
