"""Score evaluation: average precision, blending, early stopping, calibration and output validation."""
