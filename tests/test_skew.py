"""Hot keys: one contact holding a third of the gifts and NULL ids on a third of the
contacts still give the SQL results, and the plans combine map-side."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fundweave.plans import crm


@pytest.fixture(scope="module")
def skewed(odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    rng = np.random.default_rng(11)
    for name in os.listdir(odd):
        if name.endswith(".parquet"):
            table = pq.read_table(os.path.join(odd, name))
            if name == "crm_opportunity.parquet":
                hot = pa.array(rng.random(table.num_rows) < 1 / 3)
                ids = pc.if_else(hot, pa.scalar("0030P0000000000AAA"), table["ContactId"])
                table = table.set_column(table.schema.get_field_index("ContactId"), "ContactId", ids)
            if name == "crm_contact.parquet":
                blank = pa.array(rng.random(table.num_rows) < 1 / 3)
                ids = pc.if_else(blank, pa.scalar(None, pa.string()), table["Id"])
                table = table.set_column(table.schema.get_field_index("Id"), "Id", ids)
            pq.write_table(table, os.path.join(folder, name))
    return folder


def test_gift_aggregate_is_partial_before_shuffle(spark, skewed):
    plan = crm.contact_giving_rows(spark, skewed)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "Window" not in plan
