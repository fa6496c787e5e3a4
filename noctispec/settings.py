"""Default study parameters. Operators accept these as arguments, so callers can override them."""

from collections.abc import Mapping
from dataclasses import dataclass

# Channels used for feature extraction, in feature order.
CHANNELS = ("EEG", "ECG", "EMG")

# Nominal sampling rate of the feature channels.
RATE_HZ = 125

# Number of values kept from each channel's spectrum.
RESOLUTION = 250

# Nominal sampling rates, in Hz, of common polysomnography channels.
NOMINAL_RATES = {
    "EEG": 125,
    "EEG(sec)": 125,
    "ECG": 125,
    "EMG": 125,
    "EOG(L)": 50,
    "EOG(R)": 50,
    "SOUND": 10,
    "AIRFLOW": 10,
    "THOR RES": 10,
    "ABDO RES": 10,
    "NEW AIR": 10,
    "SaO2": 1,
    "H.R.": 1,
    "POSITION": 1,
    "LIGHT": 1,
    "OX stat": 1,
}

# EEG bands in Hz, as half-open intervals [low, high).
SLEEP_BANDS = {
    "delta": (0.5, 4.0),
    "theta": (4.0, 8.0),
    "alpha": (8.0, 12.0),
    "sigma": (12.0, 15.0),
    "beta": (15.0, 30.0),
}

# Display names of labels 0 and 1. CVD is cardiovascular disease.
CLASS_NAMES = ("without CVD", "with CVD")

# Fraction of the cohort held out for testing, and the seed for all pseudo-random sampling.
TEST_FRACTION = 0.25
SEED = 1738


@dataclass(frozen=True)
class Framing:
    """Signal framing parameters: frame length and hop size in samples, and the tapered fraction of each frame."""

    length: int = 250
    hop: int = 125
    taper_ratio: float = 0.25

    def __post_init__(self) -> None:
        if self.length < 2 or self.hop < 1 or not 0 <= self.taper_ratio <= 1:
            raise ValueError(
                f"need length >= 2, hop >= 1 and taper_ratio within 0..1, got {self}"
            )

    @property
    def bins(self) -> int:
        """Number of bins in a frame's one-sided spectrum; the higher bins mirror these."""
        return self.length // 2 + 1

    @property
    def reach(self) -> int:
        """Number of samples a frame needs after its first sample."""
        return self.length - 1

    def count(self, n_samples: int) -> int:
        """Return the number of frames in a signal. A trailing partial frame counts only if it covers a new sample."""
        n_frame_starts = -(-n_samples // self.hop)
        n_frames_to_cover = 1 + -(-max(n_samples - self.length, 0) // self.hop)
        return min(n_frame_starts, n_frames_to_cover)


FRAMING = Framing()


@dataclass(frozen=True)
class FeatureSpec:
    """Feature extraction settings: the channels, their framing, and the number of values per channel.

    If ``rates`` is set, a signal sampled above its channel's rate in Hz is first downsampled to that rate.
    """

    channels: tuple[str, ...] = CHANNELS
    framing: Framing | Mapping[str, Framing] = FRAMING
    resolution: int = RESOLUTION
    rates: Mapping[str, int] | None = None


FEATURES = FeatureSpec()
