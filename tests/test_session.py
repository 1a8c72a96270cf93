"""Session helpers: the shared state folder comes from the session's settings."""

from recordsmith.session import checkpoint_root, fresh_state_folder


def test_state_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root
    first, second = fresh_state_folder(spark, "job"), fresh_state_folder(spark, "job")
    assert first.startswith(root + "/") and second.startswith(root + "/")
    assert first != second
