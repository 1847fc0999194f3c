import random
from collections import Counter, defaultdict
from math import log10

import pytest

from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    collect_sorted_rows,
    split_words,
)
from tillwise.llm import parcels
from tillwise.llm.language_model import LanguageModel

START, END = object(), object()


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.raw = order, Counter()
        for tokens in map(self.tokens, texts):
            for n in range(1, order + 1):
                self.raw.update(zip(*(tokens[i:] for i in range(n))))
        del self.raw[START,]
        continuation_counts = Counter(ngram[1:] for ngram in self.raw)
        adjusted_counts = {
            ngram: (
                count
                if len(ngram) == order or ngram[0] is START
                else continuation_counts[ngram]
            )
            for ngram, count in self.raw.items()
        }
        self.followers = defaultdict(dict)
        for ngram, count in adjusted_counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        self.discounts = []
        for length in range(1, order + 1):
            n = Counter(
                count
                for ngram, count in adjusted_counts.items()
                if len(ngram) == length
            )
            estimates = [0]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts.append(
                [0, *(estimates if min(estimates) > 0 else (0.5, 1, 1.5))]
            )
        self.sums = {
            context: (
                sum(counts.values()),
                sum(self.discount(context, c) for c in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    @staticmethod
    def tokens(text):
        return (START, *split_words(ascii_lower(text)), END)

    def discount(self, context, count):
        return self.discounts[len(context)][min(count, 3)]

    def probability(self, context, token):
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(context[1:], token) if context else uniform_prob
        if context not in self.sums:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[context].get(token, 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * backoff_prob
        ) / total

    def score(self, text):
        tokens = self.tokens(text)
        contexts = [
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        ]
        return sum(log10(self.probability(*pair)) for pair in zip(contexts, tokens[1:]))


def generate_markov_text(seed):
    """Generate Markov chain text with a heavy-tailed word frequency distribution."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(rng.randrange(60)):
        state = state % 7 * 3 + int(rng.paretovariate(0.7))
        words.append(rng.choice("wW") + str(state) + " of the" * (rng.random() < 0.2))
    return " ".join(words)


TRAINING_ROWS = [
    (i, generate_markov_text(i)) for i in range(300)
] + make_edge_case_rows()
HELD_OUT_ROWS = [(1000 + i, generate_markov_text(1000 + i)) for i in range(30)] + [
    (2000, "<s> never </s> seen")
]


@pytest.mark.parametrize("order, shard_bytes", [(1, 10**9), (3, 20_000), (4, 10**9)])
def test_scores_match_reference_model(spark, tmp_path, order, shard_bytes):
    reference = ReferenceKneserNey(
        [text for _, text in drop_null_ids(TRAINING_ROWS)], order
    )
    vocab = [*reference.followers[()], "unknown"]
    context = (START, "w1", "of")[: order - 1]
    assert sum(
        reference.probability(context, token) for token in vocab
    ) == pytest.approx(1)

    LanguageModel.fit(
        create_documents_df(spark, TRAINING_ROWS), str(tmp_path), order, shard_bytes
    )
    model = LanguageModel(spark, str(tmp_path))
    texts = dict(TRAINING_ROWS + HELD_OUT_ROWS)
    result = model.score(
        create_documents_df(spark, TRAINING_ROWS + HELD_OUT_ROWS)
    ).collect()
    total = sum(reference.raw[token,] for token in vocab)
    assert (model.train_tokens, model.vocabulary_size) == (total, len(vocab) - 1)
    assert len(result) == len(drop_null_ids(TRAINING_ROWS + HELD_OUT_ROWS))
    for row in result:
        counts = [
            reference.raw[token,] for token in reference.tokens(texts[row.doc_id])[1:]
        ]
        unigram_score = sum(
            log10((count + 0.1) / (total + 0.1 * len(vocab))) for count in counts
        )
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]))
        assert row.unigram_score == pytest.approx(unigram_score)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_multi_stage_shuffle_produces_same_model_as_direct_shuffle(spark, monkeypatch):
    train_df = create_documents_df(spark, TRAINING_ROWS)
    held_out_df = create_documents_df(spark, HELD_OUT_ROWS)
    direct = LanguageModel.fit(train_df, order=2, shard_bytes=20_000)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 2)
    multi_stage = LanguageModel.fit(train_df, order=2, shard_bytes=20_000)
    assert collect_sorted_rows(
        multi_stage.score(held_out_df), "*"
    ) == collect_sorted_rows(direct.score(held_out_df), "*")


def test_model_on_hadoop_only_filesystem_is_distributed_to_workers(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri())
    train_df = create_documents_df(spark, TRAINING_ROWS[:50])
    held_out_df = create_documents_df(spark, HELD_OUT_ROWS)
    remote_model = LanguageModel.fit(
        train_df, "viewfs://models/shared/bigrams", order=2
    )
    local_model = LanguageModel(spark, str(tmp_path / "bigrams"))
    assert collect_sorted_rows(
        remote_model.score(held_out_df), "*"
    ) == collect_sorted_rows(local_model.score(held_out_df), "*")


def test_model_fitted_on_empty_table_treats_all_tokens_as_unknown(spark):
    model = LanguageModel.fit(create_documents_df(spark, []))
    assert model.score(create_documents_df(spark, [])).collect() == []
    scored_df = model.score(create_documents_df(spark, [(1, "two words")]))
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "unigram_score", "score"
    ) == [(3, 0, 0, 0)]
