"""DataFrame transformations, from calibration to model evaluation."""
