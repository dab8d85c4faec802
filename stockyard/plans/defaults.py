"""Default parameters of the parameterised reports."""
import datetime as dt

# The reporting moment when none is given: the end of the period the tables cover.
AS_OF = dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
# Zone-less form, for columns stored without a zone (request timestamps).
AS_OF_NTZ = dt.datetime(2026, 1, 1, 0, 0)
