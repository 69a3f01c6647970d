"""License notices against an exhaustive search of all word blocks."""

import random
import re
from math import ceil

from candlewick.llm.licenses import MIT_TEXT, TEMPLATES, Template, scan_licenses


def plain_labels(text, templates, threshold=0.8):
    """Every template compared with every block."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    found = set()
    for template in templates:
        parts = template.text.split()
        for start in range(-template.stride, len(words), template.stride):
            block = words[max(start, 0):start + 2 * template.stride]
            line = f" {' '.join(block)} "
            if template.phrase:
                hit = f" {template.text} " in line
            else:
                hit = (len(set(parts) & set(block)) >= ceil(threshold * len(set(parts)))
                       and all(f" {name} " in line for name in template.names))
            if hit:
                found.add(template.label)
    return found


def labels(spark, texts, templates=None):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [{n.label for n in row.notices or []} for row in scan_licenses(docs, templates).orderBy("doc_id").collect()]


def test_a_notice_needs_the_words_that_name_it(spark):
    texts = {
        "Licensed under CC BY 4.0": {"cc-by"},
        "Licensed under the GNU General Public License, version 2": {"gpl"},
        "Released under the Apache License": set(),
        "Wir gehen mit dem Hund. Released under the license of the city.": set(),
        "Released under the MIT License.": {"mit"},
        "Licensed under the Apache License, Version 2.0": {"apache-2.0"},
        "licensed under the GNU general public license version 3": {"gpl", "gpl-3.0"},
        "This is licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
    }
    assert labels(spark, list(texts)) == list(texts.values())


def test_long_license_texts(spark):
    pick = random.Random(4)
    mit, filler = MIT_TEXT.split(), [f"word{i}" for i in range(500)]
    nearly = [w for w in mit if pick.random() < 0.95]
    third = mit[:len(mit) // 3]
    own = Template("own", " ".join(f"clause{i}" for i in range(700)))
    texts = [" ".join([*filler[:333], *nearly, *filler]), " ".join([*filler, *third[20:]]), " ".join([*filler, *own.text.split()[50:]]), None]
    assert labels(spark, texts, [*TEMPLATES, own]) == [{"mit"}, set(), {"own"}, set()]


def test_labels_equal_an_exhaustive_search(spark):
    pick = random.Random(8)
    templates = [*TEMPLATES, Template("odd", "a b a c", names=("b a",)), Template("long", " ".join(f"w{i % 60}" for i in range(90)))]
    vocabulary = [w for t in templates for w in t.text.split()]
    texts = []
    for _ in range(150):
        words = []
        while len(words) < pick.choice([5, 60, 300]):
            text = pick.choice(templates).text.split()
            start = pick.randrange(len(text)) if pick.random() < 0.3 else 0
            words += [w for w in text[start:] if pick.random() < 0.93] + pick.choices(vocabulary, k=pick.randint(0, 9))
        texts.append(" ".join(w.upper() if pick.random() < 0.1 else w for w in words))
    found = labels(spark, texts, templates)
    assert found == [plain_labels(t, templates) for t in texts]
    assert any(found)
