"""What a worker keeps is dropped when it begins other work, and only then."""

from railyard.llm import worker_memory


def test_other_work_drops_what_was_kept():
    dropped = []
    worker_memory.begin("one")
    worker_memory.keep_until_other_work(lambda: dropped.append("one"))
    worker_memory.begin("one")
    assert dropped == []
    worker_memory.begin("two")
    worker_memory.begin("one")
    assert dropped == ["one"]
