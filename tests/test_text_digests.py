"""Tests for hash-based change detection, which avoids shuffling full review text."""

from forkcast.operators import updates

SCHEMA = "review_id bigint, city string, split string, user_id string, text string"


def test_hash_based_change_detection_matches_full_text_comparison(spark):
    def make_reviews(texts: dict):
        return spark.createDataFrame(
            [(n, "Town", "train", "u", text) for n, text in texts.items()], SCHEMA
        )

    long_text = "word " * 1000
    old_df = make_reviews(
        {1: long_text, 2: long_text, 3: None, 4: "", 5: None, 6: "leaves"}
    )
    new_df = make_reviews(
        {1: long_text, 2: long_text + "!", 3: "", 4: None, 5: None, 7: "enters"}
    )
    changes = updates.compute_split_changes(
        updates.hash_texts(old_df), updates.hash_texts(new_df)
    )
    assert max(len(row.text or "") for row in changes.collect()) == 32
    actual = sorted(
        updates.restore_texts(
            changes, new_df.union(make_reviews({6: "leaves"}))
        ).collect()
    )
    assert actual == sorted(updates.compute_split_changes(old_df, new_df).collect())
    assert [row.review_id for row in actual] == [2, 3, 4, 6, 7]
