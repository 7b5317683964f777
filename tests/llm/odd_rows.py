"""Made-up documents with everything that real tables get wrong."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, ids string, score string"


def odd_documents(spark, rows=None):
    words = "the quick brown fox jumps over the lazy dog and runs on home again".split()
    long = " ".join(words[i * i % 13] + str(i % 97) for i in range(40_000))
    texts = [None, "", " \n\t ", "short", "é" * 5000, long, " ".join(words) + ".", " ".join(words) + ".", "1 2 3 +++ @@ ..", "a\x01b\x00c"]
    made = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", None, "x", "y", "z", "q") for i, t in enumerate(texts)]
    made += [made[6], (None, "no id", "de", "s0", 5, None, None, None, None)]
    return spark.createDataFrame(made if rows is None else rows, SCHEMA)
