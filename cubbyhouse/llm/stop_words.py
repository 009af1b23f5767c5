"""Stop word lists: the most common function words in each language."""

STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from have he in is it not of on or that the this to was with you",
    "de": "als auch auf das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
    "ru": "а в во же за и из к как на не но о он от по с то у что это я",
}

STOP_WORDS = tuple(
    sorted(
        {word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)
