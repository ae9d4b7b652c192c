import os

import tokenizers
from tokenizers.models import BPE, WordLevel
from tokenizers.pre_tokenizers import ByteLevel, Whitespace

from archivepulse.llm.token_counts import count_tokens, merges_by_rank, token_counter, tokenizer_version

from .made_rows import EMPTY, odd_documents


def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_the_library_and_the_cache_only_grows(spark, tmp_path):
    cache, docs = str(tmp_path / "cache"), odd_documents(spark, seed=7)
    special = spark.createDataFrame([(5000, "a <|endoftext|> b", None, 1, "x")], docs.schema)
    tokenizer = tokenizers.Tokenizer.from_str(definition())

    def check(table):
        want = [(r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False))) for r in table.collect()]
        assert sorted(map(tuple, count_tokens(table, definition(), cache).collect()), key=repr) == sorted(want, key=repr)
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count()
        return stored.count()

    first = check(docs)
    assert first == len({r.text or "" for r in docs.collect()})
    assert check(docs) == first
    assert check(docs.union(special)) == first + 1


def test_counts_of_another_tokenizer_are_not_used(spark, tmp_path):
    cache = str(tmp_path / "cache")
    spark.createDataFrame([(b"x", "other", 9)], "digest binary, tokenizer string, n_tokens long").write.parquet(cache)
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert count_tokens(docs, definition(), cache).first().n_tokens == 2
    assert {r.tokenizer for r in spark.read.parquet(cache).collect()} == {"other", tokenizer_version(definition())}


def test_empty_table(spark, tmp_path):
    assert count_tokens(spark.createDataFrame([], EMPTY), definition(), str(tmp_path / "c")).count() == 0


def library_count(definition, text):
    return len(tokenizers.Tokenizer.from_str(definition).encode(text, add_special_tokens=False))


def test_counts_by_rank_equal_the_library():
    """Over every kind of character, added tokens, and runs too long for a backtracking pattern."""
    assert merges_by_rank(definition())
    count = token_counter(definition(), True)
    characters = [chr(c) for c in range(0x40000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}{c} {c}'s" for c in characters[k : k + 1000]) for k in range(0, len(characters), 1000)]
    texts += ["", " ", "a<|endoftext|> <|endoftext|>b", " " * 1_200_000 + "x", "\n" * 1_200_000, "ab" * 600_000, "-" * 1_200_000]
    tokenizer = tokenizers.Tokenizer.from_str(definition())
    assert [count(x) for x in texts] == [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def small_tokenizer(*merges, **options):
    """A byte-level tokenizer with the given merges, made up for the tests."""
    names = sorted(ByteLevel.alphabet()) + ["".join(m) for m in merges]
    tokenizer = tokenizers.Tokenizer(BPE({name: k for k, name in enumerate(names)}, list(merges), **options))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def test_tokenizers_that_do_not_merge_by_rank_alone(spark, tmp_path):
    """'abc' is merged from 'ab' and 'c', which never meet, as 'bc' is merged first."""
    never_met = small_tokenizer(("b", "c"), ("a", "b"), ("ab", "c"))
    assert merges_by_rank(small_tokenizer(("a", "b"), ("ab", "c")))
    assert not merges_by_rank(never_met)
    assert not merges_by_rank(small_tokenizer(("a", "b"), ("ab", "c"), ignore_merges=True))
    words = tokenizers.Tokenizer(WordLevel({"abc": 0, "?": 1}, unk_token="?"))
    words.pre_tokenizer = Whitespace()
    assert not merges_by_rank(words.to_str())
    docs = spark.createDataFrame([(1, "abc abc"), (1, "abc abc"), (None, None)], "doc_id long, text string")
    for k, made in enumerate([never_met, words.to_str()]):
        n = library_count(made, "abc abc")
        found = count_tokens(docs, made, str(tmp_path / f"cache-{k}")).collect()
        assert sorted(map(tuple, found), key=repr) == [(1, 7, n), (1, 7, n), (None, 0, 0)]
