from weekcast.llm import quality

RUSSIAN = """Утром мы вышли из дома и пошли к реке, потому что погода была хорошая. На берегу уже сидели рыбаки, которые
приехали сюда ещё ночью. Один из них показал нам большую щуку и рассказал, как долго он её ловил. Потом мы купались,
ели хлеб с сыром и смотрели на облака. Вечером вернулись домой усталые, но очень довольные этим днём."""
POLISH = """Rano wyszliśmy z domu i poszliśmy nad rzekę, bo pogoda była piękna. Na brzegu siedzieli już rybacy, którzy
przyjechali tutaj jeszcze w nocy. Jeden z nich pokazał nam dużego szczupaka i opowiedział, jak długo go łowił. Potem
kąpaliśmy się, jedliśmy chleb z serem i patrzyliśmy na chmury. Wieczorem wróciliśmy do domu zmęczeni, ale bardzo
zadowoleni."""
TURKISH = """Sabah evden çıktık ve nehre doğru yürüdük, çünkü hava çok güzeldi. Kıyıda gece gelen balıkçılar oturuyordu.
Bir tanesi bize büyük bir balık gösterdi ve onu ne kadar uzun sürede tuttuğunu anlattı. Sonra yüzdük, peynir ile ekmek
yedik ve bulutlara baktık. Akşam eve yorgun ama mutlu döndük. Bu gün bizim için daha önceki günler gibi değildi."""
SWAHILI = """Asubuhi watoto wa kijiji walikwenda kwenye mto kwa miguu. Maji ya mto yalikuwa baridi na safi. Wavuvi wa
kijiji walikaa kando ya mto na nyavu za samaki. Mzee mmoja alionyesha samaki mkubwa wa ajabu na kueleza hadithi ya
safari yake. Baadaye watoto walikula mkate na matunda ya shamba. Jioni walirudi nyumbani kwa furaha na uchovu wa siku
nzima."""
LIST = """apple bridge candle desert engine forest garden hammer island jacket kettle ladder market needle orange pencil
quarry rabbit saddle temple umbrella valley window yellow zipper anchor basket carpet donkey eleven finger guitar helmet
insect jungle kitchen lemon mirror napkin oyster pocket quiver ribbon silver ticket urchin velvet walnut yogurt zebra
acorn butter copper dragon"""


def test_prose_in_any_language_passes_the_stop_word_rule(spark):
    texts = [RUSSIAN, POLISH, TURKISH, SWAHILI, LIST]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert all(r.n_words >= 50 for r in got.values())
    assert [got[i].broken_rules for i in range(5)] == [[], [], [], [], ["stop_words"]]
