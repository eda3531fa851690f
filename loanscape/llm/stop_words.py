"""Common stop words, whose frequency distinguishes prose from lists and labels."""

# Articles, pronouns, prepositions, conjunctions and auxiliaries, by language.
_BY_LANGUAGE = {
    "en": """a about after all also an and are as at be been but by can for from had has have he
        her his i if in into is it its more not of on one or our she so than that the their them
        there they this to was we were what when which who will with would you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen
        einer er es für hat ich im in ist mit nach nicht noch oder sich sie sind über um und von
        war wie wir wird zu zum zur""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más no o para pero
        por que se sin sobre son su sus un una y ya""",
    "fr": """à au aux avec ce ces cette dans de des du elle en est et il ils la le les mais ne
        nous on ou par pas plus pour que qui sa se ses son sont sur un une vous""",
    "it": "che con da dei del della di e è gli il in la le ma nel non per più si sono un una",
    "nl": "aan dat de die een en het in is maar met niet om ook op te van voor zijn",
    "pt": "ao as com da das de do dos e é em mais na não no os para por que se um uma",
    "ru": "а был была было в во для же за и из или к как на не но о он она они от по с у что это",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
