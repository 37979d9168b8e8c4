"""The ten standard reports on services and assessments, run individually or as a report pack."""
