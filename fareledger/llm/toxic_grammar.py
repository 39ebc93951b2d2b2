"""Pattern grammar for toxic clauses, built from five transducers over word classes.

The first two may rewrite an insult or a violent verb as an *attack*. The other three down-weight
attacks that have no target, are negated, or occur in reported speech. A clause's weight is the sum
over all paths with exactly one attack, so "you idiot" scores 3, "what an idiot" 1, and "you are not
an idiot" 1/3.
"""

from collections.abc import Iterator

from fareledger.llm.transducers import Arc, Cascade, State, Transducer

CLAUSE_ENDS = ".!?;\n"

# Cue words for each closed class, in English, German, French and Spanish. The tokenizer splits on
# apostrophes, so "t", "ll" and "re" are the suffixes of "isn't", "I'll" and "you're".
CUES = {
    "violence": """kill murder shoot stab strangle lynch rape torture hurt punch
        töten umbringen erschießen tuer frapper égorger matar golpear apuñalar""",
    "intent": "will ll gonna going should must want wanna werde sollte vais voy quiero",
    "target": """you your yours yourself yourselves u ur dich dir dein deine euch
        tu toi vous tú usted ustedes eres""",
    "negation": """not never no t nor neither nobody nicht nie niemals kein keine
        pas jamais aucun nunca jamás ningún""",
    "report": """said says wrote writes told called calls calling claimed shouted quoted
        sagte schrieb nannte dit écrit traité dijo escribió llamó""",
    "filler": """a an the is are re was were be to so such very really just
        ein eine bist seid un une es êtes una""",
    "pause": ",",
    "quote": '"',
}
CLASSES = ("word", "insult", *CUES)

# Words that are insults in nearly every context. All others are learned from labels.
COMMON_INSULTS = (
    """asshole bastard bitch cretin dickhead dimwit dumbass halfwit idiot idiots
    imbecile jackass lowlife moron morons nitwit scumbag arschloch dummkopf vollidiot abruti connard
    crétin imbécile salaud cabrón gilipollas idiota imbécil pendejo""".split()
)

# Maximum attack weights, followed by the discount factors for mitigating context.
INSULT_WEIGHT = 3.0
THREAT_WEIGHT = 5.0
NO_INTENT_FACTOR = 1 / 25
NO_TARGET_FACTORS = {"insulting": 1 / 3, "threatening": 1 / 50}
NEGATION_FACTOR = 1 / 9
REPORTED_SPEECH_FACTOR = 1 / 9

# Number of words in a cue's scope, excluding fillers.
CUE_SCOPE_WORDS = 2

_ATTACKS = tuple(NO_TARGET_FACTORS)


def _update_cue_scope(reach: int, symbol: str, cue: str) -> int:
    """Return the number of words left in the scope of the last `cue` after reading `symbol`."""
    return (
        CUE_SCOPE_WORDS
        if symbol == cue
        else reach if symbol == "filler" else max(0, reach - 1)
    )


def _insult_arcs(state: State, symbol: str) -> Iterator[Arc]:
    yield symbol, 1.0, state
    if symbol == "insult":
        yield "insulting", INSULT_WEIGHT, state


def _threat_arcs(intent: int, symbol: str) -> Iterator[Arc]:
    # In German and French the target comes between the intent cue and the verb.
    next_state = (
        intent if symbol == "target" else _update_cue_scope(intent, symbol, "intent")
    )
    yield symbol, 1.0, next_state
    if symbol == "violence":
        yield "threatening", (
            THREAT_WEIGHT if intent else THREAT_WEIGHT * NO_INTENT_FACTOR
        ), next_state


def _target_arcs(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
    """Accept exactly one attack, at full weight if a target is in scope before or after it.

    The phase moves from "before" to the attack symbol while a target is pending, then to "done".
    """
    phase, reach = state
    next_reach = _update_cue_scope(reach, symbol, "target")
    if symbol in _ATTACKS:
        if phase == "before":
            yield symbol, 1.0, ("done", 0) if reach else (symbol, CUE_SCOPE_WORDS)
    elif phase == "before":
        yield symbol, 1.0, ("before", next_reach)
    elif phase == "done" or symbol == "target":
        yield symbol, 1.0, ("done", 0)
    elif next_reach:
        yield symbol, 1.0, (phase, next_reach)
    else:
        yield symbol, NO_TARGET_FACTORS[phase], ("done", 0)


def _target_final_weight(state: tuple[str, int]) -> float:
    return {"before": 0.0, "done": 1.0, **NO_TARGET_FACTORS}[state[0]]


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    weight = NEGATION_FACTOR if reach and symbol in _ATTACKS else 1.0
    yield symbol, weight, (
        0 if symbol == "pause" else _update_cue_scope(reach, symbol, "negation")
    )


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    weight = REPORTED_SPEECH_FACTOR if voice != "own" and symbol in _ATTACKS else 1.0
    if symbol == "quote":
        voice = "own" if voice == "quoted" else "quoted"
    elif symbol == "report" and voice == "own":
        voice = "reported"
    yield symbol, weight, voice


def clause_grammar() -> Cascade:
    """Compose the five transducers into a single cascade over the `CLASSES` alphabet."""
    return Cascade.of(
        [
            Transducer(0, _insult_arcs),
            Transducer(0, _threat_arcs),
            Transducer(("before", 0), _target_arcs, _target_final_weight),
            Transducer(0, _negation_arcs),
            Transducer("own", _reported_speech_arcs),
        ],
        CLASSES,
    )
