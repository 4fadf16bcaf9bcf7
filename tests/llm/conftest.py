import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer

from tests.llm.corpus import make_edge_case_rows, documents


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return documents(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


class _UnpickleStub:
    """Stub that replaces every global in a pickled task so that unpickling has no side effects."""

    def __new__(cls, *_):
        return cls

    @classmethod
    def __setstate__(cls, _):
        pass


class _PackageRejectingUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "tradetrail"
        ), f"executors would need {module}.{name}"
        return _UnpickleStub


@pytest.fixture(autouse=True)
def tasks_carry_their_own_code(monkeypatch):
    """Fail if a serialized task requires `tradetrail` to be installed on the executors.

    Local workers can import the package, so the dependency would otherwise go undetected.
    """
    original_dumps = CloudPickleSerializer.dumps

    def serialize_and_validate(self, task):
        _PackageRejectingUnpickler(
            io.BytesIO(payload := original_dumps(self, task))
        ).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", serialize_and_validate)
