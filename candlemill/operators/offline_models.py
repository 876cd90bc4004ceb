"""Deterministic text models that need no network, for dry runs of the assistant's jobs."""

import hashlib
import re


def echo_model(prompt: str) -> str:
    """Echo the prompt with its length. An empty prompt raises an error, as it does with a hosted model."""
    if not prompt:
        raise ValueError("The prompt is empty")
    return f"Read {len(prompt)} characters: {prompt}"


def digest_model(prompt: str) -> str:
    """Return the SHA-256 digest of the prompt, so that any change to the prompt changes the response."""
    return hashlib.sha256(prompt.encode()).hexdigest()


def rule_based_commentator(prompt: str) -> str:
    """Generate a four-section commentary from the price statistics of each timeframe in the prompt."""
    number_re = r"(-?\d+\.\d+)"
    matches = re.findall(
        rf"- (\w+) bars .*close {number_re}, mean {number_re}, low {number_re}, high {number_re} .*: (.*)",
        prompt,
    )
    if not matches:
        return "Trend: unknown.\nKey levels: unknown.\nRisks: recent prices are missing.\nConclusion: wait for data."
    trends, levels, directions = [], [], set()
    for timeframe, *stats, averages in matches:
        (close, mean, low, high), averages = map(float, stats), [
            float(value) for value in re.findall(number_re, averages)
        ]
        directions.add(
            direction := (
                "rising" if close > mean else "falling" if close < mean else "flat"
            )
        )
        below_close_count = sum(average < close for average in averages)
        averages_text = (
            f", above {below_close_count} of {len(averages)} moving averages"
            if averages
            else ""
        )
        trends.append(
            f"{direction} on {timeframe} bars, at {close:.2f} against a recent mean of {mean:.2f}{averages_text}"
        )
        levels.append(
            f"{timeframe} support near {low:.2f} and resistance near {high:.2f}"
        )
    downside = float(matches[0][1]) - min(float(groups[3]) for groups in matches)
    conclusion = (
        f"the price is {direction}"
        if len(directions) == 1
        else "the timeframes disagree"
    )
    return (
        f"Trend: {'; '.join(trends)}.\nKey levels: {'; '.join(levels)}.\n"
        f"Risks: a return to the recent low would cost {max(downside, 0):.2f} a share.\nConclusion: {conclusion}."
    )
