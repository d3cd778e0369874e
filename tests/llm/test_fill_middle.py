"""Fill-in-the-middle texts against a plain version, and back to the text."""

from __future__ import annotations

import hashlib
import re

from reelhouse.llm import fill_middle


def plain_version(doc_id, text):
    """(form, prefix, middle, suffix, lines) straight from the rules."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
    return form, "".join(units[:a]), "".join(units[a:b]), "".join(units[b:]), len(units)


def test_outputs_and_digests_equal_a_plain_version(spark):
    texts = ["", None, "\n", "\n\n", "a", "a\nb", "é\r\n x\n", "with <S> inside\nb", "<P", "x" * 100_000, "line\n" * 30_000, "y" * 32_766 + "<\n" + "P>" * 9]
    # Made-up rows: all texts under several ids, equal rows, a null id.
    rows = [(k * 50 + n, t, "clash") for k, t in enumerate(texts) for n in range(6)] + [(1, "same\nrow", None)] * 9 + [(None, "a\nb\nc", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    want, sums = [], []
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc_id, text, _ in rows:
        form, prefix, middle, suffix, n = plain_version(doc_id, text)
        output = {"plain": text or "", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        want.append((doc_id, n, form, *sizes, output))
        sums.append((doc_id, n, form, *sizes, sha(output), sha(text or "")))
    assert sorted(map(tuple, fill_middle.transform(docs).collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, fill_middle.digests(docs).collect()), key=str) == sorted(sums, key=str)
    assert {"plain", "psm", "spm"} == {w[2] for w in want}


def test_empty_table(spark):
    assert fill_middle.digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
