"""PM2.5 modelling: features, train/test splits, tree ensembles, evaluation and forecasting."""

from pyspark import cloudpickle

import tunnelair

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tunnelair)
