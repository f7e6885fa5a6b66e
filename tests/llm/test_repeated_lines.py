"""Repeated lines against a comparison of every pair."""

import random
import re

from textmod.llm import repeated_lines

SPACE = " \t\n\v\f\r"


def one_edit(a, b):
    """The places (in a, in b) of the edit that turns one sequence into the other, if one does."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = [(same + 1, same + 1), (same + 1, same), (same, same + 1)]
    return [(a[same:i], b[same:k]) for i, k in rest if i <= len(a) and k <= len(b) and a[i:] == b[k:]]


def match(a, b):
    if a == b:
        return True
    words = [re.split(f"[{SPACE}]+", x) for x in (a, b)]
    if max(map(len, words)) >= 8:
        return bool(one_edit(*words))
    letters = [" ".join(w) for w in words]
    if max(map(len, letters)) < 8:
        return False
    # A letter that is doubled can be taken out in two places, which hold the same letter.
    return any(not re.search(r"[ 0-9一-鿿]", x + y) for x, y in one_edit(*letters))


def expected(docs):
    seen, found = [], set()
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        for n, line in enumerate((text or "").split("\n") if text is not None else []):
            line = line.strip(SPACE)
            if line:
                if any(match(line, other) for other in seen):
                    found.add((doc_id, n))
                seen.append(line)
    return found


def removed(spark, docs):
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, line string, id int").repartition(3)
    rows = repeated_lines.repeated_lines(table).collect()
    assert len({(r.doc_id, r.line_no) for r in rows}) == len(rows)
    return {(r.doc_id, r.line_no) for r in rows}


def test_lines_match_every_pair(spark):
    """Edited copies of lines of 1 to 12 words, with Windows line ends, blank lines and odd spaces."""
    rng = random.Random(6)
    vocabulary = ["page", "river", "water", "a", "12", "of", "the", "level", "report", "zu", "水位", "ß"]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 13))) for _ in range(60)]
    for line in list(lines):
        for _ in range(4):
            parts = line.split(" ") if rng.random() < 0.5 else list(line)
            joint = " " if " " in line and parts == line.split(" ") else ""
            at = rng.randrange(len(parts))
            parts[at:at + 1] = rng.choice([[], [rng.choice("xy12 ")], [parts[at], rng.choice(["x", "river"[:len(joint) * 5 or 1]])]])
            lines.append(joint.join(parts))
    rng.shuffle(lines)
    docs = [(i, rng.choice(["\n", "\r\n", "\n \t\r\n", " \n"]).join(lines[i * 10:i * 10 + 10])) for i in range(30)] + [(90, None), (91, ""), (92, "\r\n\r\n")]
    want = expected(docs)
    assert removed(spark, docs) == want and len(want) > 50


def test_both_sides_of_each_length_bound(spark):
    eight, seven, letters = "one two three four five six seven eight", "one two three four five six seven", "abcdefgh"
    assert removed(spark, [(0, eight), (1, eight.replace("four", "ten"))]) == {(1, 0)}
    assert removed(spark, [(0, eight), (1, seven)]) == removed(spark, [(0, seven), (1, eight)]) == {(1, 0)}
    assert removed(spark, [(0, seven), (1, seven.replace("four", "ten")), (2, seven.replace("four", "fuur"))]) == {(2, 0)}
    assert removed(spark, [(0, letters), (1, letters[:7]), (2, letters[1:7]), (3, "abcdefgx")]) == {(1, 0), (3, 0)}


def test_repeated_rows_missing_ids_and_a_very_long_line(spark):
    rng = random.Random(7)
    words = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(50_000)]
    changed = " ".join([*words[:30_000], "changed", *words[30_001:]])
    docs = [(0, " ".join(words)), (1, changed), (2, "same line\nsame line"), (2, "same line\nsame line"), (None, "same line"), (3, " ".join(words[:9]))]
    assert removed(spark, docs) == {(1, 0), (2, 1)}


def test_the_job_lists_lines_once(spark, out_dir):
    rows = [(0, "a line\r\nanother one\r\n\r\na line\r\n\r\n"), (1, "a line"), (1, "a line"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    got = sorted(map(tuple, repeated_lines.document_lines(spark, out_dir).collect()))
    assert got == [(0, 6, 1, [3]), (1, 1, 1, [0]), (1, 1, 1, [0]), (2, 0, 0, [])]
