"""Tests that models beat their baselines on held-out data, avoid data leakage and handle minimal input."""

import random
from collections import Counter
from datetime import date
from statistics import fmean, median

import pytest

from feedloom import catalog
from feedloom.plans.models import (
    factorization,
    queries,
    tagging,
    topics,
    virality,
    volume,
)
from feedloom.plans.posts import all_posts, story_posts, valid_posts
from feedloom.sources.dataset import Dataset
from tests.support import before_as_of, article, make_df, reading, rows, run_sql, story


def test_virality_model_beats_base_rate(spark, large_sample_dir):
    base_rate = run_sql(
        large_sample_dir,
        f"""SELECT avg((score >= 100)::INT) FROM ({catalog.load_sql_statement("stories")}) AS story
            WHERE is_valid AND posted_at < '2026-01-01' AND EXISTS (
                SELECT 1 FROM metric_readings WHERE source_name = 'stories' AND source_item_id = story.source_item_id
                AND observed_at >= posted_at AND observed_at < posted_at + INTERVAL 2 HOURS)""",
    )[0][0].as_py()
    predictions = rows(
        queries.viral_story_prediction(spark, large_sample_dir),
        "is_viral",
        "probability",
    )
    assert all(0 <= probability <= 1 for _, probability in predictions)
    brier_score = fmean(
        (label - probability) ** 2 for label, probability in predictions
    )
    assert brier_score <= 0.75 * fmean(
        (label - base_rate) ** 2 for label, _ in predictions
    )


def predict_virality(training_scores, held_out_score):
    records = [
        story(n, posted_at=before_as_of(days=9), score=score)
        for n, score in enumerate(training_scores)
    ]
    readings = [
        reading(n, before_as_of(days=9), score // 4)
        for n, score in enumerate(training_scores)
    ]
    readings += [
        reading("new", before_as_of(hours=hours), score)
        for hours, score in [(5, -2), (4, 30), (4, 30), (3, 999)]
    ]
    stories_df = story_posts(
        make_df(
            "story_content",
            [
                *records,
                story("new", posted_at=before_as_of(hours=5), score=held_out_score),
            ],
        )
    )
    (row,) = rows(
        virality.train_and_predict(
            virality.build_labeled_examples(
                stories_df, make_df("metric_readings", readings)
            ),
            before_as_of(days=1),
        )
    )
    return row


def test_final_score_does_not_leak_into_virality_prediction():
    non_viral, viral = (
        predict_virality([4, 40, 120, 400], score) for score in (0, 5000)
    )
    assert (non_viral[:3], viral[:3]) == (("new", 30, False), ("new", 30, True))
    assert non_viral[3] == pytest.approx(viral[3])


@pytest.mark.parametrize(("training_scores", "probability"), [([], 0.0), ([500], 1.0)])
def test_virality_handles_empty_or_single_class_training_set(
    training_scores, probability
):
    assert predict_virality(training_scores, 0)[3] == probability


def test_tag_suggestions_beat_popularity_baseline(spark, sample_dir):
    article_tags = run_sql(
        sample_dir,
        """SELECT * FROM (SELECT DISTINCT source_item_id, lower(trim(unnest(tags))) AS tag,
                  published_at < '2026-01-08' AS training
           FROM article_content WHERE is_valid AND published_at IS NOT NULL)
           WHERE tag != ''""",
    ).to_pylist()
    top_tags = dict(
        Counter(row["tag"] for row in article_tags if row["training"]).most_common(3)
    )
    held_out = {
        (row["source_item_id"], row["tag"])
        for row in article_tags
        if not row["training"]
    }
    suggestions = rows(
        queries.article_tag_suggestion(spark, sample_dir), "source_item_id", "tag_name"
    )
    assert set(Counter(item_id for item_id, _ in set(suggestions)).values()) == {3}
    assert len(held_out & set(suggestions)) >= 1.2 * sum(
        tag in top_tags for _, tag in held_out
    )


def test_articles_without_known_words_fall_back_to_most_common_tags():
    training = [
        article(1, title="borrow checker", tags=[" Rust"]),
        *(article(n, title=None, tags=["go", ""]) for n in (2, 3)),
    ]
    unseen_df = make_df(
        "article_content",
        [
            article("a", title="The Borrow rules"),
            article("b", title=None, tags=["rust"]),
        ],
    )
    suggestions_df = tagging.fit(make_df("article_content", training)).suggest(
        unseen_df
    )
    assert rows(suggestions_df) == [
        ("a", 1, "rust"),
        ("a", 2, "go"),
        ("b", 1, "go"),
        ("b", 2, "rust"),
    ]
    assert (
        rows(tagging.fit(make_df("article_content", [article(1)])).suggest(unseen_df))
        == []
    )


def test_forecast_beats_hourly_mean_baseline(spark, large_sample_dir):
    baselines = run_sql(
        large_sample_dir,
        f"""SELECT source_name, count(*) / (28 * 24) AS mean FROM ({catalog.load_sql_statement("posts")})
            WHERE is_valid AND posted_at >= '2025-12-11' AND posted_at < '2026-01-08' GROUP BY ALL""",
    ).to_pylist()
    forecasts = rows(queries.hourly_volume_forecast(spark, large_sample_dir))
    assert len(forecasts) == 2 * 7 * 24
    for baseline in baselines:
        pairs = [
            (actual, predicted)
            for name, _, actual, predicted in forecasts
            if name == baseline["source_name"]
        ]
        mse = fmean((actual - predicted) ** 2 for actual, predicted in pairs)
        assert mse <= 0.8 * fmean(
            (actual - baseline["mean"]) ** 2 for actual, _ in pairs
        )


def test_forecast_captures_seasonality_and_ignores_spikes_and_future_posts():
    daily = [story(days, posted_at=before_as_of(days=days)) for days in range(1, 29)]
    spikes = [
        story(f"{days}-{n}", posted_at=before_as_of(days=days))
        for days in (0, 3)
        for n in range(50)
    ]
    forecast_df = volume.forecast_hourly_posts(
        story_posts(make_df("story_content", daily + spikes)), date(2026, 1, 15), days=1
    )
    assert forecast_df.count() == 48
    assert rows(forecast_df.filter("expected_posts != 0")) == [
        ("stories", before_as_of(), 50, 1.0)
    ]


def test_topics_span_sources_with_different_vocabularies():
    # Synthetic titles: stories and articles sample from overlapping halves of two vocabularies.
    rng = random.Random(6)
    vocabularies = [
        [f"{topic}{n}" for n in range(8)] for topic in ("cooking", "sailing")
    ]
    stories = [
        story(n, title=" ".join(rng.sample(vocabularies[n % 4 == 0][:5], 3)))
        for n in range(200)
    ]
    articles = [
        article(n, title=" ".join(rng.sample(vocabularies[n % 2][3:], 3)))
        for n in range(200)
    ]
    posts_df = all_posts(
        make_df("story_content", [*stories, story("x", title=None)]),
        make_df("article_content", articles),
    )

    shared_topics = rows(
        topics.find_shared_topics(posts_df, topics.fit(posts_df, topics=2)),
        "story_posts",
        "article_posts",
        "terms",
    )
    assert [
        (story_count, article_count, sorted(terms))
        for story_count, article_count, terms in shared_topics
    ] == [
        (50, 100, vocabularies[1]),
        (150, 100, vocabularies[0]),
    ]


def test_topic_weights_match_mllib_als_with_only_first_iteration_in_mllib(monkeypatch):
    # Synthetic titles, partitioned into several blocks.
    rng = random.Random(8)
    vocabulary = [f"word{n}" for n in range(30)]
    titles = [
        " ".join(rng.sample(vocabulary[n % 3 * 8 :][:14], 2 + n % 4))
        for n in range(300)
    ]
    posts_df = story_posts(
        make_df(
            "story_content", [story(n, title=title) for n, title in enumerate(titles)]
        )
    )
    original_als, max_iter_args = topics.ALS, []
    monkeypatch.setattr(factorization, "_USES_PER_BLOCK", 400)
    monkeypatch.setattr(
        topics,
        "ALS",
        lambda **options: max_iter_args.append(options["maxIter"])
        or original_als(**options),
    )
    actual = rows(topics.fit(posts_df, topics=3, iterations=3).weights)
    assert max_iter_args == [1]

    monkeypatch.setattr(
        topics, "ALS", lambda **options: original_als(**{**options, "maxIter": 3})
    )
    expected = rows(topics.fit(posts_df, topics=3, iterations=1).weights)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-3
    )


def test_finds_topic_of_rare_keywords_far_apart_in_title():
    # Synthetic titles. Each of the 2,100 background keywords occurs at least 12 times; each topic keyword only 10.
    rng = random.Random(7)
    background_words = [f"word{n}" for n in range(2100)]
    topic_words = [f"rare{n}" for n in range(8)]
    shuffled = [
        word
        for _ in range(12)
        for word in rng.sample(background_words, len(background_words))
    ]
    titles = [
        " ".join(shuffled[start : start + 3]) for start in range(0, len(shuffled), 3)
    ]
    titles += [
        " ".join([*topic_words[:4], *rng.sample(background_words, 4), *topic_words[4:]])
        for _ in range(10)
    ]
    posts_df = story_posts(
        make_df(
            "story_content", [story(n, title=title) for n, title in enumerate(titles)]
        )
    )
    assert topic_words in [
        sorted(terms) for _, terms in rows(topics.fit(posts_df, topics=4).terms)
    ]


def test_top_topic_terms_cooccur_in_held_out_titles(spark, large_sample_dir):
    dataset = Dataset(spark, large_sample_dir)
    model = topics.fit(
        valid_posts(dataset.story_content, dataset.article_content).filter(
            "posted_at < '2026-01-01'"
        )
    )
    held_out = run_sql(
        large_sample_dir,
        f"""SELECT list(keyword) AS keywords FROM ({catalog.load_sql_statement("keyword_mentions")})
            WHERE posted_at >= '2026-01-01' GROUP BY source_name, source_item_id""",
    )["keywords"].to_pylist()

    def compute_support(*terms):
        return fmean(all(term in keywords for term in terms) for keywords in held_out)

    lifts = [
        compute_support(a, b) / (compute_support(a) * compute_support(b) or 1)
        for _, (a, b, *_) in rows(model.terms)
    ]
    assert median(lifts) > 5


def test_weekly_topic_shares_sum_to_at_most_one(spark, sample_dir):
    weekly_df = (
        queries.cross_source_topics(spark, sample_dir)
        .groupBy("week_start")
        .sum("story_share", "article_share")
    )
    assert all(
        0 < share <= 1 + 1e-9 for _, *shares in rows(weekly_df) for share in shares
    )
    assert weekly_df.count() > 1


def test_titles_without_keywords_produce_no_shared_topics():
    posts_df = all_posts(
        make_df("story_content", [story(1, title="the")]),
        make_df("article_content", [article(1, title=None)]),
    )
    assert rows(topics.find_shared_topics(posts_df, topics.fit(posts_df))) == []
