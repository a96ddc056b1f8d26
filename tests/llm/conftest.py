import pytest

from clinicmart.operators import joins


@pytest.fixture
def without_broadcasts(as_on_a_cluster, monkeypatch):
    """Disable size-based broadcasts so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
