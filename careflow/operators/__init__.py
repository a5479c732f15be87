"""DataFrame operators.  Each takes DataFrames and parameters and returns a DataFrame lazily.

Modules are imported upstream first, so the equivalent SQL of a layer can build on the layers it
reads from.
"""

from careflow.operators import bronze, silver, meld, gold, model
from careflow.operators import cohort, measures, security, questions, quality, prediction
