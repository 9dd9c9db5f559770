"""Domain-agnostic DataFrame operators that take column names as arguments.

Every ``Fitted`` subclass is imported here to register it, so that any saved model can be loaded.
"""

from lotline.operators.binning import Intervals
from lotline.operators.centres import Centres
from lotline.operators.encoding import Indicators
from lotline.operators.fitted import Chain, Fitted
from lotline.operators.imputation import Fills
from lotline.operators.least_squares import GroupModels, LinearModel
from lotline.operators.missing import FilledRows
from lotline.operators.outliers import Fence, Fences
from lotline.operators.regressors import CorrectedModel, MLlibModel
from lotline.operators.scaling import MinMaxScaler, Scaler, StandardScaler

__all__ = [
    "Centres",
    "Chain",
    "CorrectedModel",
    "Fence",
    "Fences",
    "FilledRows",
    "Fills",
    "Fitted",
    "GroupModels",
    "Indicators",
    "Intervals",
    "LinearModel",
    "MLlibModel",
    "MinMaxScaler",
    "Scaler",
    "StandardScaler",
]
