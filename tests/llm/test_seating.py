import numpy as np
from pyspark import cloudpickle

from taxolink.llm import seating


def test_log_gamma_is_picklable_after_use():
    values = np.array([1.0, 3.0])
    expected = seating._log_gamma(values)
    unpickled_fn = cloudpickle.loads(cloudpickle.dumps(seating._log_gamma))
    assert unpickled_fn(values).tolist() == expected.tolist()
