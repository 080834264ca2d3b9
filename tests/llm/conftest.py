import pytest

from tests.llm.support import make_edge_case_rows, generate_text, write_corpus
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture(scope="session")
def corpus_folders(sample_data, tmp_path_factory) -> dict[str, str]:
    items = [
        (1, generate_text(907, 40)),
        (10, "ÉTÉ été"),
        (2, generate_text(7, 60)),
        (3, None),
    ]
    labelled_rows = [(*row, "xx") for row in make_edge_case_rows()]
    return {
        "sample": str(sample_data / "sf0.01"),
        "odd": write_corpus(tmp_path_factory.mktemp("odd"), labelled_rows, items),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), []),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_folder(request, spark, corpus_folders):
    """Yield each corpus folder, using cluster-like settings for the edge-case ("odd") corpus."""
    with settings(spark, CLUSTER_LIKE_CONF if request.param == "odd" else {}):
        yield corpus_folders[request.param]


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield
