"""What is found in a document does not depend on the documents searched with it."""

import random

from souq.llm.decontamination import find_leaks


def test_neighbours_do_not_matter(spark):
    # Made-up words; items stand at the start, in the middle and at the end of documents, partly cut or edited.
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(400)]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(5, 40)))) for i in range(60)]
    documents = []
    for i in range(400):
        item = pick.choice(items)[1].split()
        for _ in range(pick.randint(0, len(item) // 4)):
            item[pick.randrange(len(item))] = pick.choice(words)
        cut = pick.randint(0, len(item) // 6)
        before, after = (pick.choices(words, k=pick.choice((0, 3, 30))) for _ in range(2))
        documents.append((i, " ".join(before + item[: len(item) - cut] + after)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def leaks(rows, partitions):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
        return sorted(tuple(r) for r in find_leaks(docs, benchmark).collect())

    together = leaks(documents, 1)
    assert len(together) > 150
    assert together == leaks(documents[::-1], 7) == leaks(pick.sample(documents, len(documents)), 3)
