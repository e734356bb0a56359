"""A grammar for scoring abusive clauses, built as a cascade of five weighted transducers.

The input is a clause encoded as word classes. On each path, the insult and threat transducers tag
exactly one word as the attack. The target, negation and reported-speech transducers then weight that
tag by its context. A clause's weight, the sum over all paths, is therefore the sum over its attacks.
"""

from carestrata.llm.transducers import Automaton, Transducer, compose

WORD_CLASSES = range(9)
OTHER, INSULT, HARSH, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE = WORD_CLASSES

# Attack tags emitted by the first two transducers.
ABUSE, MENACE = ATTACKS = 9, 10

# A clause can have a non-zero weight only if it contains one of these classes.
TRIGGERS = (INSULT, HARSH, VIOLENCE)

# Seed lexicon for each class, mostly English. Harsh words also have harmless senses.
SEED_WORDS = {
    INSULT: "asshole bastard bitch cretin dumbass halfwit idiot idiotic idiots imbecile jackass "
    "loser losers moron moronic morons scum scumbag stupid "
    "abruti arschloch connard crétin dummkopf estúpido idiota imbécil imbécile trottel",
    HARSH: "clown coward creep disgusting dumb filthy fool freak garbage jerk liar pathetic pig "
    "trash ugly useless vermin vile worthless",
    VIOLENCE: "beat behead choke destroy hurt kill murder punch shoot slaughter stab strangle "
    "torture matar töten tuer umbringen",
    INTENT: "gonna i'll i'm shall should we'll will vais voy werde",
    TARGET: "he's her him she's them they're u you you're your yourself yourselves "
    "dich eres toi tu tú usted vous",
    NEGATION: "ain't aren't cannot didn't doesn't don't isn't neither never no nobody nor not "
    "wasn't weren't won't wouldn't jamais kein keine nicht nie nunca pas",
    REPORT: "according alleged called claimed claims quoted reported said says shouted testified "
    "told wrote dijo dit sagte schrieb",
    QUOTE: '"',
}

# Maximum distance, in words, at which a cue affects an attack.
SCOPE_LENGTH = 4

HARSH_WEIGHT = 0.3
VIOLENCE_WEIGHT = 0.4
INTENDED_VIOLENCE_WEIGHT = 1.5
TARGETED_WEIGHT = 2.0
UNTARGETED_WEIGHTS = {ABUSE: 1.0, MENACE: 0.05}
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.15


def _update_scope(left: int, is_cue: bool) -> int:
    return SCOPE_LENGTH if is_cue else max(left - 1, 0)


def _insult_arcs(marked: bool, symbol: int):
    """Optionally tag one insulting or harsh word."""
    yield marked, symbol, 1.0
    if not marked and symbol in (INSULT, HARSH):
        yield True, ABUSE, 1.0 if symbol == INSULT else HARSH_WEIGHT


def _threat_arcs(intent: int | None, symbol: int):
    """Tag exactly one violent verb unless an insult is tagged. The state is None after a tag."""
    if intent is None:
        if symbol != ABUSE:
            yield None, symbol, 1.0
        return
    yield (
        None if symbol == ABUSE else _update_scope(intent, symbol == INTENT)
    ), symbol, 1.0
    if symbol == VIOLENCE:
        yield None, MENACE, INTENDED_VIOLENCE_WEIGHT if intent else VIOLENCE_WEIGHT


def _target_arcs(state: tuple[int, int] | None, symbol: int):
    """Weight an attack by whether a target is mentioned nearby.

    The state holds the most recent target or attack symbol and its remaining scope.
    """
    last_symbol, left = state or (None, 0)
    if symbol in ATTACKS and last_symbol == TARGET:
        yield None, symbol, TARGETED_WEIGHT
    elif symbol == TARGET and last_symbol in ATTACKS:
        yield None, symbol, TARGETED_WEIGHT / UNTARGETED_WEIGHTS[last_symbol]
    elif symbol == TARGET or symbol in ATTACKS:
        yield (symbol, SCOPE_LENGTH), symbol, UNTARGETED_WEIGHTS.get(symbol, 1.0)
    else:
        yield (last_symbol, left - 1) if left > 1 else None, symbol, 1.0


def _negation_arcs(left: int, symbol: int):
    """Down-weight an attack that closely follows a negation."""
    weight = NEGATED_WEIGHT if left and symbol in ATTACKS else 1.0
    yield _update_scope(left, symbol == NEGATION), symbol, weight


def _report_arcs(state: tuple[bool, bool], symbol: int):
    """Down-weight an attack that follows a reporting verb or is inside quotation marks."""
    reported, quoted = state
    weight = REPORTED_WEIGHT if (reported or quoted) and symbol in ATTACKS else 1.0
    reported = reported or symbol == REPORT
    yield (reported, not reported and quoted != (symbol == QUOTE)), symbol, weight


def build_clause_grammar() -> Transducer:
    return compose(
        Transducer(False, _insult_arcs),
        Transducer(0, _threat_arcs, final=lambda intent: intent is None),
        Transducer(None, _target_arcs),
        Transducer(0, _negation_arcs),
        Transducer((False, False), _report_arcs),
    )


def build_clause_automaton() -> Automaton:
    return Automaton.of(build_clause_grammar(), WORD_CLASSES)
