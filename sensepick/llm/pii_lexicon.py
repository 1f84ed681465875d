"""Lowercase lexicons used by the PII labeling functions."""

# Common given names in English, German, French and Spanish, plus a few from other languages.
GIVEN_NAMES = frozenset("""
    ahmed aisha alejandro alice amanda ana andrea andreas andrew anna anne anthony antonio barbara
    bob brian camille carlos carmen carol charles chris christopher claire daniel david elena
    elizabeth emily emma eric fatima francisco françois george hannah hans helen henry isabel ivan
    jacques james jane javier jean jennifer jessica john jorge josé joseph juan julia jürgen karen
    karl kevin klaus laura linda lisa lucía luis lukas manuel margaret maria marie maría mary
    matthew michael michel miguel mohammed monika nancy nathalie nicolas olga oliver olivia omar
    pablo patricia paul pedro peter philippe pierre priya raj richard robert sabine sandra sarah
    sofia sophie stefan steven susan thomas ursula wei william wolfgang yuki
    """.split())

# Common family names in the same languages.
FAMILY_NAMES = frozenset("""
    ali allen anderson becker bernard brown chen clark davis doe dubois dupont durand fernández
    fischer garcia garcía gómez gonzalez gonzález harris hernandez hoffmann ivanov jackson johnson
    jones khan kim kumar laurent lee lefebvre leroy lewis lopez lópez martin martinez martínez meyer
    miller moore moreau müller nguyen patel pérez robinson rodriguez rodríguez rossi sánchez sato
    schmidt schneider schulz silva singh smith tanaka taylor thompson wagner walker wang weber
    williams wilson wright zhang
    """.split())

# Stop words for name detection, which may be capitalised but are not part of a person's name:
# function words, greetings, titles, and terms for institutions, places and documents.
COMMON_WORDS = frozenset("""
    a an and as at but by das dear der des die dr du ein eine el en et for from hello herr hi if in
    is it la las le les los mr mrs ms not of on or prof that the this to un una und une was with
    academy agency airport association avenue bank center centre church city college commons company
    corporation council county court department foundation general group hospital hotel inc
    institute international island kingdom lake library licence license limited ltd ministry museum
    national new north office park press public republic river road school society software south
    square states station street union united university version
    """.split())

# Known value prefixes by PII kind: card issuer codes, IBAN country codes and access key prefixes.
KNOWN_PREFIXES = {
    "card": tuple("34 35 36 37 4 51 52 53 54 55 6011 62 65".split()),
    "iban": tuple("at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se".split()),
    "secret": tuple(
        "aiza akia asia gho_ ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
    ),
}

# Context keywords that indicate each kind of PII.
CONTEXT_CUES = {
    "email": set("contact correo courriel email mail mailto write".split()),
    "ip": set("address client host ip ipv4 ipv6 login server".split()),
    "card": set("amex card carte credit debit karte mastercard tarjeta visa".split()),
    "phone": set(
        "call cell fax mobile phone tel telefon telephone téléphone teléfono".split()
    ),
    "ssn": set("security social ssn taxpayer".split()),
    "iban": set("account bank compte cuenta iban konto transfer".split()),
    "secret": set("apikey bearer key passwd password pwd secret token".split()),
    "name": set(
        "dear dr frau herr mme mr mrs ms name named patient prof señor señora".split()
    ),
    "address": set(
        "address adresse deliver dirección live lives living resides ship".split()
    ),
}

# Context keywords that indicate a non-PII identifier, such as an order number or a checksum.
NON_PII_CUES = frozenset("""
    build checksum commit digest doi hash invoice isbn issn md5 model order part release revision
    serial sha sha1 sha256 sku ticket tracking uuid version
    """.split())
