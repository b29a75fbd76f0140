"""Built-in lexicons for the hostile-clause grammar, available without training.

A trailing * is a wildcard matching one or more letters. Terms in the `WORD` class have no role in
the grammar and are only used to detect the language of a clause.
"""

from screenledger.llm.transducers import (
    HARM,
    INSULT,
    INTENSIFIER,
    INTENT,
    NEGATOR,
    PAUSE,
    QUOTE,
    REPORTER,
    SPEAKER,
    TARGET,
    WORD,
)


def _lexicon(words_by_class: dict[str, str]) -> dict[str, str]:
    return {
        term: word_class
        for word_class, terms in words_by_class.items()
        for term in terms.split()
    }


# Insults and punctuation, which apply regardless of the clause's language.
SEED_LEXICON = _lexicon(
    {
        INSULT: """
            asshol* bastard bastards bitch bitches clown clowns coward cowards cretin cretins
            disgusting dumb dumbass fool fools idiot idiot* imbecil* jerk jerks loser losers moron
            moron* pathetic scum scumba* stupid trash vermin worthless
            abschaum arschloch dummkopf mistkerl trottel versager vollidiot
            abruti abrutie connard connasse crétin crétine imbécile salaud salope
            cabrón estúpida estúpido gilipollas imbécil pendeja pendejo
        """,
        PAUSE: ", :",
        QUOTE: '" “ ” „ « »',
    }
)

# The remaining classes are per language, since words like "die" and "du" vary in meaning.
GRAMMAR_WORDS = {
    "en": _lexicon(
        {
            INTENSIFIER: "absolute bloody complete damn fucking such total utter",
            HARM: "beat burn destroy die hang hurt kill murder punch shoot stab strangle",
            INTENT: "deserve deserves going gonna hope i'd i'll shall should we'll will",
            TARGET: "u ur y'all ya you you'll you're your yours yourself yourselves",
            SPEAKER: "i i've we we've",
            NEGATOR: "ain't aren't don't isn't never no nobody not wasn't won't wouldn't",
            REPORTER: "called claimed quoted reported said says shouted told wrote yelled",
            PAUSE: "but",
            WORD: "a an and are is of the to",
        }
    ),
    "de": _lexicon(
        {
            INTENSIFIER: "blöde blöder dreckiger elender totaler verdammte verdammter",
            HARM: "erschießen erstechen erwürgen sterben töten umbringen verletzen verprügeln",
            INTENT: "hoffe sollst sollt werde werden will wirst",
            TARGET: "dein deine dich dir du euch",
            SPEAKER: "ich wir",
            NEGATOR: "kein keine keinen nicht nie niemals niemand",
            REPORTER: "behauptete gesagt nannte rief sagt sagte schrieb",
            PAUSE: "aber sondern",
            WORD: "bist das der die ein eine ist und",
        }
    ),
    "fr": _lexicon(
        {
            INTENSIFIER: "espèce gros grosse pauvre sale",
            HARM: "blesser crever étrangler frapper massacrer mourir poignarder tuer",
            INTENT: "allez allons j'espère va vais vas veux",
            TARGET: "t'es te toi tu vous",
            SPEAKER: "j'ai je nous",
            NEGATOR: "aucun jamais pas personne",
            REPORTER: "affirme crié déclaré dit écrit traité",
            PAUSE: "mais",
            WORD: "de des du es est et la le les un une",
        }
    ),
    "es": _lexicon(
        {
            INTENSIFIER: "completo maldita maldito pedazo puto",
            HARM: "apuñalar disparar estrangular golpear herir matar morir",
            INTENT: "espero mereces quiero vais vamos vas voy",
            TARGET: "eres sois te ti tú usted",
            SPEAKER: "nosotros yo",
            NEGATOR: "jamás nadie ningún no nunca",
            REPORTER: "afirmó dice dijo escribió gritó llamó",
            PAUSE: "pero sino",
            WORD: "a de el es la los que un una y",
        }
    ),
}
