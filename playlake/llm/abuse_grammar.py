"""Abuse detection grammar: five finite-state transducers, composed into one over a clause's word classes.

The first two detect insults and threats. The other three weight each finding by whether it is targeted, negated,
or reported speech. States track the number of words left in a cue's scope.
"""

from collections.abc import Hashable
from typing import NamedTuple

from playlake.llm.transducers import Arc, Step, Transducer

WORD_CLASSES = (
    OTHER,
    INSULT,
    HARM,
    FATE,
    INTENSIFIER,
    INTENT,
    TARGET,
    SPEAKER,
    NEGATOR,
    CONTRAST,
    REPORTER,
) = range(11)

# Punctuation symbols: a comma or colon, and the start and end of a quotation attributed to someone else.
MARKS = PAUSE, QUOTE, UNQUOTE = range(11, 14)
SYMBOLS = (*WORD_CLASSES, *MARKS)

# A clause can only match if it contains a word from one of these classes.
TRIGGERS = (INSULT, HARM, FATE)

# English words by class. Tokenization splits on apostrophes, so "isn't" yields `t` and "I'll" yields `ll`.
ENGLISH_LEXICON = {
    INSULT: """
        idiot idiots idiotic moron morons moronic imbecile cretin dumb dumbass stupid brainless fool fools clown clowns
        loser losers pathetic worthless disgusting scum scumbag trash filth vermin jerk creep freak bastard asshole
        bitch
    """,
    HARM: "kill murder hurt harm stab shoot strangle beat punch smash destroy burn torture hunt",
    FATE: "die suffer rot bleed killed murdered shot hanged beaten stabbed",
    INTENSIFIER: "total totally complete completely utter utterly absolute absolutely damn bloody fucking",
    INTENT: "will ll shall gonna going should must deserve deserves hope want wanna go",
    TARGET: "you your yourself yourselves u ur he she him her they them people",
    SPEAKER: "i we",
    NEGATOR: "not no never nor neither nobody hardly cannot t dont wont isnt arent",
    CONTRAST: "but just yet however",
    REPORTER: "said says wrote writes called calls shouted yelled told quoted claimed tweeted posted replied",
}

_INTENT_WINDOW = 4
_SUBJECT_WINDOW = 5
_OBJECT_WINDOW = 3
_NEGATION_WINDOW = 6
_SPEAKER_WINDOW = 2

_PERSON_CLASSES = (TARGET, SPEAKER)
_OWN = "own words"
_INDIRECT = "indirect speech"
_QUOTED = "quotation"


class Finding(NamedTuple):
    """A detected `insult`, `threat` (against an object) or `ill wish` (against a subject), with its `modifiers`."""

    kind: str
    modifiers: tuple[str, ...] = ()

    def modified(self, modifier: str) -> "Finding":
        return self._replace(modifiers=(modifier, *self.modifiers))

    def __str__(self) -> str:
        return " ".join((*self.modifiers, self.kind))


def build_abuse_transducers() -> list[Transducer]:
    """Build the insult, threat, target, negation and reported-speech transducers. Each one feeds the next."""
    specs = (
        (False, _skip_punctuation(_insult_step)),
        (1, _skip_punctuation(_threat_step)),
        ((0, 0), _skip_punctuation(_target_step)),
        ((0, False), _negation_step),
        ((_OWN, 0), _reported_speech_step),
    )
    cascade, alphabet = [], SYMBOLS
    for initial_state, step in specs:
        cascade.append(Transducer.build(initial_state, alphabet, step))
        alphabet = cascade[-1].outputs()
    return cascade


def _skip_punctuation(step: Step) -> Step:
    """Wrap `step` so that punctuation passes through without changing the state."""
    return lambda state, symbol: (
        Arc(state, symbol) if symbol in MARKS else step(state, symbol)
    )


def _insult_step(intensified: bool, symbol: Hashable) -> Arc:
    if symbol == INSULT:
        return Arc(False, Finding("insult"), 1.5 if intensified else 1.0)
    return Arc(symbol == INTENSIFIER, symbol)


def _threat_step(reach: int, symbol: Hashable) -> Arc:
    """Detect violent words that follow an intent word or start the clause as an imperative."""
    if symbol == INTENT:
        return Arc(_INTENT_WINDOW, symbol)
    if reach and symbol in (HARM, FATE):
        return Arc(reach, Finding("threat" if symbol == HARM else "ill wish"))
    return Arc(max(reach - 1, 0), symbol)


def _target_step(state: tuple[int, int], symbol: Hashable) -> Arc:
    """Upweight insults that follow a target, and require a target before an ill wish or after a threat."""
    subject_reach, object_reach = state
    next_state = max(subject_reach - 1, 0), max(object_reach - 1, 0)
    if symbol == TARGET:
        target_state = _SUBJECT_WINDOW, 0
        return (
            Arc(target_state, Finding("threat").modified("aimed"), 3.0)
            if object_reach
            else Arc(target_state, symbol)
        )
    if not isinstance(symbol, Finding):
        return Arc(next_state, symbol)
    if symbol.kind == "threat":
        return Arc((next_state[0], _OBJECT_WINDOW), OTHER)
    if subject_reach:
        return Arc(
            next_state,
            symbol.modified("aimed"),
            2.0 if symbol.kind == "insult" else 3.0,
        )
    return Arc(next_state, symbol if symbol.kind == "insult" else OTHER)


def _negation_step(state: tuple[int, bool], symbol: Hashable) -> Arc:
    """Downweight negated findings.

    Negation scope extends past a comma, as in a list, unless a new person follows or the negator was a bare "no".
    """
    reach, after_pause = state
    if symbol in MARKS:
        return Arc((reach, reach > 0), symbol)
    if symbol == NEGATOR:
        return Arc((_NEGATION_WINDOW, False), symbol)
    is_finding = isinstance(symbol, Finding)
    ends_scope = after_pause and (
        symbol in _PERSON_CLASSES or (is_finding and reach == _NEGATION_WINDOW)
    )
    if not reach or symbol == CONTRAST or ends_scope:
        return Arc((0, False), symbol)
    return (
        Arc((reach - 1, False), symbol.modified("negated"), 0.1)
        if is_finding
        else Arc((reach - 1, False), symbol)
    )


def _reported_speech_step(state: tuple[str, int], symbol: Hashable) -> Arc:
    """Downweight findings in reported speech. "I told you" does not count, and "but you" resumes the author's voice.

    `cue` tracks a recent "I" in the author's voice, or an immediately preceding "but" in indirect speech.
    """
    voice, cue = state
    if symbol in (QUOTE, UNQUOTE):
        return Arc((_QUOTED if symbol == QUOTE else _OWN, 0), symbol)
    if voice == _OWN:
        if symbol in _PERSON_CLASSES:
            return Arc((_OWN, _SPEAKER_WINDOW if symbol == SPEAKER else 0), symbol)
        return Arc(
            (
                (_INDIRECT, 0)
                if symbol == REPORTER and not cue
                else (_OWN, max(cue - 1, 0))
            ),
            symbol,
        )
    if isinstance(symbol, Finding):
        return Arc((voice, 0), symbol.modified("reported"), 0.25)
    if cue and symbol in _PERSON_CLASSES:
        return _reported_speech_step((_OWN, 0), symbol)
    return Arc((voice, int(voice == _INDIRECT and symbol == CONTRAST)), symbol)
