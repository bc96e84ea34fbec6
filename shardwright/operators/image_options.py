"""Parse ordered image options written in command-line syntax.

Options can be a single string (``"-tonemap -resize 50%"``) or a list
(``["-tonemap", "-resize 50%"]``). They operate on linear RGB values, where 1 is white, and are
validated before any file is read.

===================================  ==============================================================
``-crop WxH+X+Y``                    Crop to this rectangle, clipped to the image bounds.
``-flip``, ``-flop``                 Flip vertically or horizontally.
``-rotate DEGREES``                  Rotate clockwise by a multiple of 90.
``-sample SIZE``                     Resize with nearest-neighbour sampling.
``-resize SIZE``                     Resize with the current resampling filter.
``-filter NAME``                     box, triangle, catrom or lanczos (default), for later resizes.
``-blur RxS``, ``-sharpen RxS``      Gaussian with radius R (0 for automatic) and sigma S.
``-unsharp RxS[+GAIN[+THRESHOLD]]``  Apply an unsharp mask.
``-gamma G``                         Raise values to the power 1/G.
``-level BLACK,WHITE[,G]``           Rescale this range to [0, 1]; percentages are allowed.
``-auto-level``                      Rescale the image's own min-max range to [0, 1].
``-exposure STOPS``                  Multiply by a power of two.
``-modulate B[,S[,H]]``              Adjust brightness, saturation and hue, in percent.
``-negate``, ``-greyscale``          Invert, or set all channels to the luminance.
``-tonemap``                         Compress highlights using per-pixel luminance.
``-local-tonemap SIGMA``             Compress highlights using neighbourhood luminance.
``-quality Q``                       JPEG quality from 1 to 100 (default 92).
===================================  ==============================================================

A SIZE is ``WxH`` (fit inside), ``WxH!`` (exact), ``WxH^`` (cover), ``WxH>`` (fit, downscale
only), ``W``, ``xH``, a percentage, or a fraction such as ``2/3`` (dimensions are rounded up).
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from shardwright.defaults import DEFAULT_QUALITY
from shardwright.operators import pixels

PixelStep = Callable[[np.ndarray], np.ndarray]

_NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_POSITIVE_INT_PATTERN = r"([1-9][0-9]*)"


@dataclass(frozen=True)
class ImageOptions:
    """Validated options: ordered pixel steps, the option string for each, and the JPEG quality."""

    steps: tuple[PixelStep, ...] = ()
    spellings: tuple[str, ...] = ()
    quality: int = DEFAULT_QUALITY

    def __post_init__(self):
        if len(self.steps) != len(self.spellings):
            raise ValueError(
                "every step needs a spelling, by which a resumed job knows it again"
            )

    @property
    def digest(self) -> str:
        """Hash of the steps and quality, ignoring whitespace, list form and explicit defaults."""
        return hashlib.sha256(
            repr((self.spellings, self.quality)).encode()
        ).hexdigest()[:16]

    @classmethod
    def parse(cls, options: ImageOptionsLike) -> ImageOptions:
        """Parse options, raising ``ValueError`` for an unknown option or an invalid argument."""
        if isinstance(options, cls):
            return options
        tokens = iter(
            (options if isinstance(options, str) else " ".join(options)).split()
        )
        steps = []
        spellings = []
        quality = DEFAULT_QUALITY
        filter_name = "lanczos"
        for name in tokens:
            if name in _STEPS_WITHOUT_ARGUMENT:
                steps.append(_STEPS_WITHOUT_ARGUMENT[name])
                spellings.append(name)
                continue
            if name not in (*_STEPS_WITH_ARGUMENT, "-quality", "-filter", "-resize"):
                raise ValueError(f"unknown image option {name!r}")
            argument = next(tokens, "")
            try:
                if name == "-quality":
                    quality = int(_parse_numbers(argument, r"([1-9][0-9]?|100)")[0])
                elif name == "-filter":
                    if (filter_name := argument.lower()) not in pixels.FILTERS:
                        raise KeyError(filter_name)
                elif name == "-resize":
                    steps.append(
                        _make_resize_step(
                            pixels.resample, argument, *pixels.FILTERS[filter_name]
                        )
                    )
                    spellings.append(f"-filter {filter_name} -resize {argument}")
                else:
                    steps.append(_STEPS_WITH_ARGUMENT[name](argument))
                    spellings.append(f"{name} {argument}")
            except (ArithmeticError, KeyError, ValueError):
                raise ValueError(
                    f"bad argument {argument!r} for image option {name}"
                ) from None
        return cls(tuple(steps), tuple(spellings), quality)

    def apply(self, image: np.ndarray) -> np.ndarray:
        """Apply the steps in order, skipping the rest if the image becomes empty."""
        for step in self.steps:
            if image.size:
                image = step(image)
        return image


ImageOptionsLike = str | Sequence[str] | ImageOptions


def _parse_numbers(argument: str, pattern: str) -> list[float]:
    match = re.fullmatch(pattern, argument)
    if match is None:
        raise ValueError(argument)
    return [float(group) for group in match.groups() if group]


def _require_positive(number: float) -> float:
    if number <= 0:
        raise ValueError(number)
    return number


def _make_step(func: Callable[..., np.ndarray], *args) -> PixelStep:
    return lambda image: func(image, *args)


def _parse_target_size(argument: str) -> Callable[[int, int], Sequence[int]]:
    """Parse a SIZE into a function that maps an image's width and height to its target size."""
    if re.fullmatch(f"{_POSITIVE_INT_PATTERN}/{_POSITIVE_INT_PATTERN}", argument):
        return lambda *dims: [math.ceil(dim * Fraction(argument)) for dim in dims]
    if re.fullmatch(f"{_POSITIVE_INT_PATTERN}x{_POSITIVE_INT_PATTERN}!", argument):
        return lambda *_: [int(dim) for dim in argument[:-1].split("x")]
    if re.fullmatch(f"{_NUMBER_PATTERN}%", argument):
        factor = _require_positive(float(argument[:-1]) / 100)
        return lambda *dims: _scale_dimensions(dims, factor)
    match = re.fullmatch(
        f"(?=x?[1-9]){_POSITIVE_INT_PATTERN}?(?:x{_POSITIVE_INT_PATTERN}?)?([>^]?)",
        argument,
    )
    if match is None:
        raise ValueError(argument)
    *limits, mode = match.groups()

    def fit_to_box(*dims: int) -> Sequence[int]:
        factors = [int(limit) / dim for limit, dim in zip(limits, dims) if limit]
        return _scale_dimensions(
            dims, {"": min(factors), "^": max(factors), ">": min(1, *factors)}[mode]
        )

    return fit_to_box


def _scale_dimensions(dims: Sequence[int], factor: float) -> list[int]:
    return [max(1, int(dim * factor + 0.5)) for dim in dims]


def _make_resize_step(
    func: Callable[..., np.ndarray], argument: str, *args
) -> PixelStep:
    get_target_size = _parse_target_size(argument)
    return lambda image: func(
        image, *get_target_size(image.shape[1], image.shape[0]), *args
    )


def _make_gaussian_step(
    func: Callable[..., np.ndarray], argument: str, extra_pattern: str = ""
) -> PixelStep:
    radius, sigma, *extra_args = _parse_numbers(
        argument, f"{_NUMBER_PATTERN}x{_NUMBER_PATTERN}{extra_pattern}"
    )
    return _make_step(func, radius, _require_positive(sigma), *extra_args)


def _crop(argument: str) -> PixelStep:
    box = _parse_numbers(
        argument,
        rf"{_POSITIVE_INT_PATTERN}x{_POSITIVE_INT_PATTERN}\+([0-9]+)\+([0-9]+)",
    )
    return _make_step(pixels.crop, *map(int, box))


def _rotate(argument: str) -> PixelStep:
    quarter_turns, remainder = divmod(int(argument), 90)
    if remainder:
        raise ValueError(argument)
    return _make_step(np.rot90, -quarter_turns)


def _level(argument: str) -> PixelStep:
    black, white, *gamma = _parse_numbers(
        argument, f"{_NUMBER_PATTERN}%?,{_NUMBER_PATTERN}%?(?:,{_NUMBER_PATTERN})?"
    )
    divisor = 100 if "%" in argument else 1
    return _make_step(
        pixels.level, black / divisor, white / divisor, *map(_require_positive, gamma)
    )


def _modulate(argument: str) -> PixelStep:
    return _make_step(
        pixels.modulate,
        *_parse_numbers(
            argument, f"{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})?(?:,{_NUMBER_PATTERN})?"
        ),
    )


_STEPS_WITHOUT_ARGUMENT: dict[str, PixelStep] = {
    "-flip": np.flipud,
    "-flop": np.fliplr,
    "-auto-level": lambda image: pixels.level(image, image.min(), image.max()),
    "-negate": _make_step(pixels.level, 1.0, 0.0),
    "-greyscale": pixels.greyscale,
    "-grayscale": pixels.greyscale,
    "-tonemap": pixels.tonemap,
}
_STEPS_WITH_ARGUMENT: dict[str, Callable[[str], PixelStep]] = {
    "-crop": _crop,
    "-rotate": _rotate,
    "-sample": lambda text: _make_resize_step(pixels.sample, text),
    "-blur": lambda text: _make_gaussian_step(pixels.blur, text),
    "-sharpen": lambda text: _make_gaussian_step(pixels.unsharp, text),
    "-unsharp": lambda text: _make_gaussian_step(
        pixels.unsharp, text, rf"(?:\+{_NUMBER_PATTERN})?" * 2
    ),
    "-gamma": lambda text: _make_step(
        np.power, 1 / _parse_numbers(text, _NUMBER_PATTERN)[0]
    ),
    "-level": _level,
    "-exposure": lambda text: _make_step(
        np.multiply, 2 ** _parse_numbers(text, f"([+-]?{_NUMBER_PATTERN})")[0]
    ),
    "-modulate": _modulate,
    "-local-tonemap": lambda text: _make_step(
        pixels.local_tonemap, _require_positive(*_parse_numbers(text, _NUMBER_PATTERN))
    ),
}
