import math

import pytest

from sparkyard.operators.encoder import hashed_embedding


def test_encoder_laws(spark):
    df = spark.createDataFrame([("Spark joins, fast",), ("spark JOINS fast",), (" ",), (None,),
                                ("x" * 5000 + " y",)], "t string")
    rows = df.select(hashed_embedding("t").alias("v")).collect()
    for r in rows:
        assert len(r.v) == 384 and all(math.isfinite(x) for x in r.v)
        assert abs(math.sqrt(sum(x * x for x in r.v)) - 1) < 1e-5
    assert rows[0].v == rows[1].v  # tokens are lower-cased words


def test_custom_encoder_runs_in_batches(spark):
    import numpy as np
    import pytest as _pytest

    from sparkyard.operators.encoder import embed

    def encoder(texts):
        out = np.zeros((len(texts), 8), dtype=np.float32)
        out[:, 0] = [len(t) for t in texts]
        return out

    df = spark.createDataFrame([(i, "x" * i) for i in range(250)], "i long, t string").coalesce(1)
    rows = embed(df, "t", "v", dim=8, encoder=encoder, batch_size=100).collect()
    assert len(rows) == 250 and all(r.v[0] == r.i and len(r.v) == 8 for r in rows)
    with _pytest.raises(Exception, match="expected"):
        embed(df, "t", "v", dim=4, encoder=encoder).collect()


def test_vectors_leave_python_in_small_batches():
    import numpy as np
    import pyarrow as pa

    from sparkyard.operators import encoder
    hashes = [[i, i + 8, 3 - i] for i in range(2500)]
    batches = list(encoder._bucket_vectors(8).func(iter([pa.array(hashes[:2100]), pa.array(hashes[2100:])])))
    assert max(len(b) for b in batches) <= encoder.ROWS and sum(len(b) for b in batches) == 2500
    for h, v in zip(hashes, (v for b in batches for v in b.to_pylist())):
        want = np.bincount(np.mod(h, 8), weights=[1.0 if x >> 32 & 1 else -1.0 for x in h], minlength=8)
        norm = np.linalg.norm(want)
        assert np.allclose(v, want / norm if norm else np.eye(8)[0])
